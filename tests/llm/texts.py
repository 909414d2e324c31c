"""Small made-up texts for the tests: random words, copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Columns that an operator might use internally; none may disturb it.
EXTRA_SCHEMA = SCHEMA + ", id string, root int, path string, n int, start string, content string, size int, words string"


def words(rng: random.Random, n: int) -> list[str]:
    """Invented words, some outside ASCII."""
    return ["".join(rng.choice("abcdeéñü") for _ in range(rng.randint(2, 6))) for _ in range(n)]


def corpus(seed: int = 1, n: int = 60) -> list[tuple[int | None, str | None]]:
    """(doc_id, text) rows with every relation the de-duplication operators look for."""
    rng = random.Random(seed)
    shared = words(rng, 50)
    rows: list[tuple[int | None, str | None]] = []
    for i in range(n):
        own = words(rng, rng.choice([3, 4, 5, 34, 35, 36, 80, 200]))
        if i % 4 == 0:
            at = rng.randint(0, len(own))
            own[at:at] = shared[rng.randint(0, 10):]
        if i % 5 == 1 and rows and rows[-1][1]:
            own = rows[-1][1].split()
            if i % 10 == 1:
                own[len(own) // 2] = "changed"
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(own)))
    rows += [(1000, None), (1001, ""), (1002, " \n\t "), (1003, "one"), (1004, "one"), (1005, "..."), (1006, "O n e"),
             (1007, " ".join(["again"] * 90)), (1008, "x" * 3000), (1009, " ".join(words(rng, 30_000)))]
    return rows


def frame(spark, rows, extra: bool = False):
    """The rows as a documents table, with columns of clashing names if ``extra``."""
    full = [(i, t, None, "s", None) + ((None, 7, "p", None, "s", "c", 3, "w") if extra else ()) for i, t in rows]
    return spark.createDataFrame(full, EXTRA_SCHEMA if extra else SCHEMA)
