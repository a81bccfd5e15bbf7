"""Detect personal names and generate surrogates with the same gender and script."""

import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names, grouped by gender and script. A name is only replaced by another from the same group.
GIVEN_NAMES = (
    "Alice Barbara Carmen Claire Elizabeth Emily Emma Fatima Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía "
    "Margaret Maria Marie Mary Monika Nancy Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula",
    "Ahmed Andrew Carlos Charles Daniel David François Jacques James Javier John José Joseph Juan Jürgen Klaus Luis "
    "Matthew Michael Miguel Mohammed Paul Peter Pierre Rahul Richard Robert Stefan Thomas William Wolfgang",
    "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    "Александр Алексей Андрей Борис Владимир Дмитрий Иван Игорь Михаил Николай Павел Сергей",
    "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Ιωάννα Μαρία Σοφία",
    "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
)
# Honorific titles, abbreviated and in full.
_SHORT_TITLES = "Dr Dra Mlle Mme Mr Mrs Ms Prof Sr Sra Srta"
_TITLES = "Frau Herr Herrn Madame Monsieur Señor Señora [Гг]осподин [Гг]оспожа [Κκ]υρία [Κκ]ύριος"
# Stopwords that can follow a name in headings but are not part of it.
_NAME_STOPWORDS = "An And At By For From In Is Of On The To Was With"

# Consonants and vowels used to generate surrogate words, by script.
LETTERS = {
    "Latin": ("bdfgklmnprstvz", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрстф", "аеиоу"),
    "Greek": ("βγδζθκλμνπρτφχ", "αειου"),
}
_LATIN_ENDINGS = [
    "berg",
    "field",
    "ford",
    "ley",
    "man",
    "mont",
    "rez",
    "ski",
    "son",
    "ton",
]

_ALL_GIVEN_NAMES = " ".join(GIVEN_NAMES).split()
_WORD = (
    rf"(?!(?:{'|'.join(_NAME_STOPWORDS.split())})\b)"
    r"(?:\p{Lu}')?\p{Lu}\p{Ll}++(?:\p{Lu}\p{Ll}++)?(?![\p{LC}\d])"
)
TITLE = rf"(?:(?:(?:{'|'.join(_SHORT_TITLES.split())})\.?|{'|'.join(_TITLES.split())}) ){{1,3}}"

# Matches a title followed by up to three capitalised words, or a known given name followed by one or two.
PERSON = (
    r"(?=[\p{Lu}гκ]\p{Ll}++\.? \p{Lu})"
    rf"(?:{TITLE}{_WORD}|(?:{'|'.join(_ALL_GIVEN_NAMES)})(?= {_WORD}))(?:[ -]{_WORD}){{0,2}}"
)


def extract_name_words(matches: Column) -> Column:
    """Extract the distinct words from an array of ``PERSON`` matches, excluding titles."""
    words = F.transform(
        matches, lambda name: F.split(F.regexp_replace(name, f"^{TITLE}", ""), "[ -]")
    )
    return F.array_distinct(F.flatten(words))


def is_given_name(word: Column) -> Column:
    """Return whether the word is one of the ``GIVEN_NAMES``."""
    return word.isin(_ALL_GIVEN_NAMES)


def substitute_given_name(name: Column, key: bytes) -> Column:
    """Map a name through a keyed cyclic permutation of its group, so names never map to themselves or collide."""
    successors = {}
    for group in GIVEN_NAMES:
        cycle = sorted(
            group.split(),
            key=lambda given_name: hmac.digest(key, given_name.encode(), "sha256"),
        )
        successors |= zip(cycle, cycle[1:] + cycle[:1])
    return F.try_element_at(
        F.str_to_map(F.lit(",".join(map(":".join, successors.items())))), name
    )


def masculine_form(surname: Column) -> Column:
    """Normalize a surname to its lowercase masculine form, so Slavic and Greek gendered variants compare equal."""
    normalized = F.lower(surname)
    for feminine, masculine in (
        ("(ов|ев|ин)а$", "$1"),
        ("ская$", "ский"),
        ("ου$", "ος"),
        ("([ηαήά])$", "$1ς"),
    ):
        normalized = F.regexp_replace(normalized, feminine, masculine)
    return F.translate(normalized, "άέήίόύώ", "αεηιουω")


def choose_surname_ending(surname: Column, seed: Column) -> Column:
    """Choose an ending in the same script as a surname in ``masculine_form``, gendered only if the original is."""
    return (
        F.when(surname.rlike("(ов|ев|ин|ский)$"), "нов")
        .when(surname.rlike(r"\p{IsCyrillic}"), "ченко")
        .when(surname.rlike(r"\p{IsGreek}"), "τάκος")
        .otherwise(
            F.get(
                F.lit(_LATIN_ENDINGS),
                F.pmod(seed, F.lit(len(_LATIN_ENDINGS))).cast("int"),
            )
        )
    )


def inflected_like(invented: Column, mention: Column) -> Column:
    """Capitalise a generated surname and convert it to the feminine form if the mention is feminine."""
    feminine = F.regexp_replace(F.regexp_replace(invented, "ов$", "ова"), "ος$", "ου")
    return F.initcap(
        F.when(mention.rlike("(ова|ева|ина|ская|ου|[ηαήά])$"), feminine).otherwise(
            invented
        )
    )
