"""Hash trees against a plain version on the driver."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tillflow.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves, fan_out):
    """The top over ``leaves`` and the digests before and after each leaf at every level."""
    paths, places, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for k, place in enumerate(places):
            first = place - place % fan_out
            paths[k].append(("".join(level[first:place]), "".join(level[place + 1 : first + fan_out])))
            places[k] = place // fan_out
        level = [digest(*level[k : k + fan_out]) for k in range(0, len(level), fan_out)]
    return level[0], paths


def expected(docs, fan_out):
    groups = defaultdict(list)
    for d in docs:
        groups[d["source"]].append(d)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    values = {}
    for name in names:
        held = [(d["doc_id"], leaf(*[d[c] for c in manifest.COLUMNS]), d) for d in groups[name]]
        groups[name] = sorted(held, key=lambda h: (h[0] is not None, h[0] or 0, h[1]))
        values[name] = tree([h[1] for h in groups[name]], fan_out)
    root, above = tree([values[n][0] for n in names], fan_out)
    rows = []
    for name, rest in zip(names, above, strict=True):
        for (doc_id, own, doc), path in zip(groups[name], values[name][1], strict=True):
            reached = leaf(*[doc["copy" if c == "text" else c] for c in manifest.COLUMNS])
            for before, after in path + rest:
                reached = digest(before, reached, after)
            proof = digest(*[b + a for b, a in path + rest])
            rows.append((doc_id, own, values[name][0], root, proof, reached, reached == root))
    return rows


@pytest.mark.parametrize("fan_out", [2, 3, 4])
def test_proofs_equal_those_of_a_plain_tree(spark, fan_out):
    sizes = {None: 5, "": 1, "a": 28, "b": 4, "é": 3, "Z": 9, "=": 2}
    docs = []
    for source, size in sizes.items():
        for k in range(size):
            text = None if k == 2 else "one\ntwo 日\n" * (k % 4)
            copy = text.replace("\n", "") if text and k % 2 else text
            docs.append({"doc_id": 100 * len(docs) - k, "text": text, "lang": None if k % 3 else "en", "source": source, "n_chars": k, "copy": copy})
    docs += [docs[-1], docs[-1], docs[3] | {"doc_id": None}, docs[4] | {"doc_id": None}]
    schema = "doc_id long, text string, lang string, source string, n_chars long, copy string"
    frame = spark.createDataFrame([tuple(d.values()) for d in docs], schema).withColumns({"key": F.lit(1), "at": F.lit("x")})
    found = manifest.verified_documents(frame.repartition(3), "copy", fan_out)
    rows = sorted(map(tuple, found.collect()), key=str)
    assert rows == sorted(expected(docs, fan_out), key=str)
    assert {r[-1] for r in rows} == {True, False}


def test_one_row_is_its_own_root_and_none_has_no_rows(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    row = manifest.verified_documents(spark.createDataFrame([(1, "t", None, "s", 1)], schema), "text").first()
    own = leaf(1, "s", None, 1, "t")
    assert tuple(row) == (1, own, own, own, digest(), own, True)
    assert manifest.verified_documents(spark.createDataFrame([], schema), "text").count() == 0
