"""The manifest against a plain recursive tree, on small tables."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from creatorlens.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, fanout):
    """The top of a tree and each leaf's siblings, left to right and level by level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place - place % fanout
            ways[i].append(("".join(nodes[start:place]), "".join(nodes[place + 1:start + fanout])))
            at[i] = place // fanout
        nodes = [digest(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], ways


def plain_manifest(rows, fanout=3):
    """Rows of (doc_id, source, text)."""
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    tops = {name: climb([leaf for *_, leaf in sorted(trees[name])], fanout) for name in names}
    root, upper = climb([tops[name][0] for name in names], fanout)
    return root, sorted(
        (known and key, found, tops[name][0], way + above)
        for name, above in zip(names, upper) for (known, key, found), way in zip(sorted(trees[name]), tops[name][1]))


def found_rows(found):
    return sorted((r["doc_id"] is not None and r["doc_id"], r["leaf"], r["subroot"],
                   [(s["left"], s["right"]) for s in r["proof"]]) for r in found)


@pytest.mark.parametrize("levels", [7, 2])
def test_manifest_equals_plain_trees(spark, levels):
    # Made-up rows: one large source, a lone row, a null source, null and repeated ids, exact repeats, non-ASCII names.
    rows = [(i * 7 % 401, "web" if i % 3 else "news", f"text {i}\nü") for i in range(400)]
    rows += [(1, "lone", "x"), (2, None, None), (3, None, ""), (None, "web", "no id"), (5, "web", "twice"), (5, "web", "twice")]
    rows += [(1000 + i, f"site {i} é" if i % 2 else f"Site {i} 𝄞", "y" * i) for i in range(30)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("leaf", F.lit(1))
    found = merkle.manifest(table.repartition(5), ["doc_id", "source", "text"], levels=levels).collect()
    root, plain = plain_manifest(rows)
    assert {(r["root"], r["folded_root"]) for r in found} == {(root, root)}
    assert found_rows(found) == plain


def test_folding_a_changed_row_gives_the_root_of_the_changed_table(spark):
    # Made-up rows; in the delivered copy one text has lost its line feeds.
    rows = [(i, "ab"[i % 2], f"a\n{i}") for i in range(50)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    changed = F.when(F.col("doc_id") == 17, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = {r["doc_id"]: r for r in merkle.manifest(table, ["doc_id", "source", "text"], delivered={"text": changed}).collect()}
    root = plain_manifest(rows)[0]
    other = plain_manifest([(i, s, t.replace("\n", "") if i == 17 else t) for i, s, t in rows])[0]
    assert {i: r["folded_root"] for i, r in found.items()} == {i: other if i == 17 else root for i in range(50)}


def test_empty_and_single_row_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert merkle.manifest(empty, ["text"]).collect() == []
    one = merkle.manifest(spark.createDataFrame([(1, "a", "b")], empty.schema), ["text"]).first()
    assert one["leaf"] == one["subroot"] == one["root"] == one["folded_root"] == leaf(["b"]) and one["proof"] == []
