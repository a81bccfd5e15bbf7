"""Score document quality from text statistics, using heuristic rules and boosted trees."""
