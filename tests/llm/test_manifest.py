"""The Merkle manifest against a plain computation of the same tree."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starloom.llm import manifest

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, node string, size int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def climb(nodes):
    """The root of ``nodes`` and, for each of them, the siblings on its way up as (before, after)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            start = i // 16 * 16
            path.append(("".join(nodes[start:i]), "".join(nodes[i + 1 : start + 16])))
        nodes, at = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)], [i // 16 for i in at]
    return nodes[0], paths


def expected(rows, changed):
    """``changed`` says which texts read in lower case now."""
    sources = sorted({r[2] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for s in sources:
        own = sorted((r[0] is not None, r[0] or 0, leaf(r[0], r[2], r[3], r[4], r[1]), r) for r in rows if r[2] == s) if len(rows) else []
        trees.append((own, *climb([x[2] for x in own])))
    root, tops = climb([t[1] for t in trees])
    out = []
    for (own, subroot, paths), top in zip(trees, tops):
        for (*_, node, r), path in zip(own, paths):
            path = path + top
            folded = leaf(r[0], r[2], r[3], r[4], r[1].lower() if r[1] and changed(r) else r[1])
            for before, after in path:
                folded = digest(before, folded, after)
            out.append((r[0], node, subroot, root, digest(*[b + a for b, a in path]), folded, folded == root))
    return out


def rows_of(n):
    rows = [(i, f"Text Ä {i}" if i % 9 else None, "abc"[i % 3] if i % 2 else "hot", "en" if i % 5 else None, i % 100, "x", 1) for i in range(n)]
    return rows + [(n, "", None, None, None, None, None), (n + 1, "A" * 3_000_000, "lone", "en", 5, "x", 1), (3, "again", "a", None, None, "x", 1)]


@pytest.mark.parametrize("levels, n", [(3, 700), (1, 700), (2, 9000), (3, 1), (3, 0)])
def test_proofs_lead_to_the_root(spark, levels, n):
    rows = rows_of(n)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    lowered = {"text": F.when(F.col("doc_id") % 4 == 0, F.lower("text")).otherwise(F.col("text"))}
    got = [tuple(r) for r in manifest.manifest(docs, lowered, levels).collect()]
    assert sorted(got) == sorted(expected(rows, lambda r: r[0] % 4 == 0))
    assert n < 9 or any(not r[-1] for r in got) and any(r[-1] for r in got)


def test_odd_rows(spark):
    same = [(7, "Same", "s", "en", 4, None, None)] * 20 + [(None, None, None, None, None, None, None)] * 2
    docs = spark.createDataFrame(same, SCHEMA)
    assert sorted(map(str, manifest.manifest(docs).collect())) == sorted(map(str, manifest.manifest(docs.repartition(4)).collect()))
    assert all(r.verified for r in manifest.manifest(docs).collect())
    assert manifest.manifest(docs.limit(0)).count() == 0
    one = manifest.manifest(docs.limit(1)).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof == digest()
