"""Small document tables for the text-corpus tests.  All texts are made up."""

import random

WORDS = "river stone cloud amber field north paper silver garden window morning letter market bridge copper forest".split()


def prose(seed: int, n: int = 80) -> str:
    """``n`` words of filler in lines of ten, different for every seed."""
    rng = random.Random(seed)
    words = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n)]
    return "\n".join(" ".join(words[i:i + 10]) for i in range(0, n, 10))


def documents(spark, rows):
    """(doc_id, text, source) from tuples, with columns whose names the operators use themselves."""
    full = [(doc_id, text, source, 0, "kept", 0.5) for doc_id, text, source in rows]
    return spark.createDataFrame(full, "doc_id long, text string, source string, n_words int, spans string, score double")


# Null and empty texts, a repeated row, a null id and a very long text.
ODD = [(1, None, "a"), (2, "", "a"), (3, prose(3), None), (3, prose(3), None), (None, prose(4), "b"), (5, prose(5, 30_000), "b")]
