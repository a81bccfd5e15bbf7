"""Synthetic text generation and reference implementations for verifying the operators."""

import random
from collections.abc import Iterable

DOCS_SCHEMA = "doc_id long, text string"


def generate_text(seed: int, num_words: int) -> str:
    """Generate lines of random synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sta ver tion ple dra".split()
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        + rng.choice([" "] * 12 + [".\n"])
        for _ in range(num_words)
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
