"""Small document tables made up for the tests, and plain versions of the text rules."""

import random
import re

SCHEMA = "doc_id bigint, text string, lang string, source string, size string, node string, word string"


def documents(spark, texts, source=None):
    """A table of ``(doc_id, text)`` pairs with columns whose names operators use themselves."""
    rows = [(i, t, "en", source(i) if source else "a", "x", "y", "z") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n, vocabulary=4000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def edited(text, seed, changes):
    rng, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


#: Null, empty and blank texts, a repeated row, a null id and a very long text.
ODD = [(90, None), (91, ""), (92, " \t\n"), (93, "one two"), (93, "one two"), (None, "no id here at all"), (94, "long " * 60_000)]
