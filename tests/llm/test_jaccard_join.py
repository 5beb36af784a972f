"""The similarity join against all pairs, on made-up texts."""

import random
import re

import pytest

from creatorlens.llm import jaccard_join


def plain_components(rows, words, percent):
    """{row number: (size, smallest id reachable)} for rows of (id, text)."""
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    roots = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= percent * len(x | sets[j]) and roots[i] != roots[j]:
                old, new = roots[i], roots[j]
                roots = [new if r == old else r for r in roots]
    lowest = {}
    for (key, _), root in zip(rows, roots):
        if key is not None:
            lowest[root] = min(lowest.get(root, key), key)
    return sorted(((key, len(s), lowest.get(root)) for (key, _), s, root in zip(rows, sets, roots)), key=str)


def edited(draw, text, edits):
    text = list(text)
    for _ in range(edits):
        text[draw.randrange(len(text))] = f"new{draw.randrange(10**6)}"
    return text


@pytest.mark.parametrize("region_shingles", [jaccard_join.REGION_SHINGLES, 4000, 600])
def test_join_equals_all_pairs(spark, region_shingles):
    # Made-up texts: chains of edited copies, a passage that many texts share, and one large group of near copies.
    draw = random.Random(9)
    common = [f"c{i}" for i in range(60)]
    texts = []
    for _ in range(60):
        base = [f"w{draw.randrange(5000)}" for _ in range(draw.choice([3, 8, 40, 150]))]
        for _ in range(draw.randrange(1, 4)):
            texts.append(base)
            base = edited(draw, base, draw.randrange(3))
    texts += [common + [f"u{draw.randrange(10**6)}" for _ in range(draw.randrange(5, 60))] for _ in range(40)]
    texts += [edited(draw, [f"g{i}" for i in range(120)], draw.randrange(5)) for _ in range(60)]
    rows = [(i, " ".join(t).upper() if i % 5 == 0 else "\n".join(t)) for i, t in enumerate(texts)]
    rows += [(9000, None), (9001, " \t"), (9002, ""), (None, rows[0][1]), (9003, "ü"), (9004, "Ü"), (0, rows[40][1]), (9005, "ü")]
    draw.shuffle(rows)
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, node string, size int")
    found = jaccard_join.similar_documents(table.repartition(3), words=4, percent=85, region_shingles=region_shingles).collect()
    assert sorted(map(tuple, found), key=str) == plain_components(rows, 4, 85)


def test_empty_table(spark):
    assert jaccard_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
