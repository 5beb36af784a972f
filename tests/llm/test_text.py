"""Operators on documents against plain versions on small made-up rows."""

import base64
import itertools
import math
import os
import re
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creatorlens.llm import language, mixing, near_dedup, packing, secret_scan, tokens, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, id string, row string"


def _docs(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", [None] * len(texts))[i], columns.get("source", [None] * len(texts))[i], "x", "y")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _text(rng, n=60):
    return " ".join(rng.choice(["alpha", "beta", "Gamma", "delta", "eps", "zeta", "eta", "theta", "iota", "kappa"], n))


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    texts = [None, "", " \n", "one", "ONE", "two words"]
    for _ in range(12):
        words = _text(rng).split()
        texts += [" ".join(words)] * 2
        for edits in (1, 2, 4, 8):
            changed = list(words)
            for i in rng.choice(len(words), edits, False):
                changed[i] = "new"
            texts.append(" ".join(changed))
    found = near_dedup.near_duplicates(_docs(spark, texts), words=2).collect()
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append(set(zip(w, w[1:])) or set(map(tuple, [w] if w else [])))
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    assert {(r["doc_id"], r["size"], r["component"]) for r in found} == {
        (i, len(s), root[i]) for i, s in enumerate(sets)}


def test_sketches_rule_out_far_fewer_links_than_bands_miss():
    """Over all numbers of equal registers that two sets of one size and similarity 0.8 can have."""
    n = near_dedup.REGISTERS
    same = np.arange(n + 1)
    a = np.full((n + 1, n), 5, np.uint16)
    b = np.where(np.arange(n) < same[:, None], 5, np.where(np.arange(n) % 2, 4, 6)).astype(np.uint16)
    fits = near_dedup.possible(np.full(n + 1, 100.0), np.full(n + 1, 100.0), a, b, 0.8)
    chance = np.array([math.comb(n, k) * 0.8**k * 0.2**(n - k) for k in same])
    assert chance[~fits].sum() < (1 - 0.8**near_dedup.BAND_SIZE)**near_dedup.BANDS / 100


def test_a_long_chain_of_near_copies_is_one_group(spark, monkeypatch):
    """Every text is linked only to those a few edits away, though all share most words."""
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1500)
    words = [f"w{i}" for i in range(150)]
    texts = []
    for step in range(60):
        words[2 * step + 1] = f"x{step}"
        texts.append(" ".join(words))
    order = np.random.default_rng(5).permutation(len(texts))
    found = near_dedup.near_duplicates(_docs(spark, [texts[i] for i in order]), words=2).collect()
    assert len(found) == len(texts) and {r["component"] for r in found} == {0}


def test_components_of_a_bucket_meet_in_blocks(spark, monkeypatch):
    rng = np.random.default_rng(8)
    base = rng.choice(2**60, 100, replace=False)
    sets = [np.unique(np.concatenate([base[rng.random(100) < 0.93], rng.choice(2**60, 3)])).astype(np.uint64)
            for _ in range(40)]
    linked = {(a, b) for a, b in itertools.combinations(range(40), 2) if near_dedup._similar(sets[a], sets[b], 80)}
    root = list(range(40))
    for a, b in linked:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    for limit in (400, 2**18):
        monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", limit)
        graph = near_dedup._Nodes(None, None, 2, 80)
        items = spark.createDataFrame([(i, x.tobytes()) for i, x in enumerate(sets)], "node long, items binary")
        monkeypatch.setattr(graph, "sets", lambda wanted: items)
        # Nodes 0 to 9 are said to be one component already.
        members = spark.createDataFrame([(1, i, 0 if i < 10 else i, len(x)) for i, x in enumerate(sets)],
                                        "bucket long, node long, root long, size long")
        links = [tuple(r) for r in graph.bridges(members).collect()]
        assert all(tuple(sorted(x)) in linked for x in links)
        got = [0 if i < 10 else i for i in range(40)]
        want = list(root)
        for i in range(10):
            want = [want[0] if r == want[i] else r for r in want]
        for a, b in links:
            low, high = sorted((got[a], got[b]))
            got = [low if r == high else r for r in got]
        assert len(set(zip(got, want))) == len(set(got)) == len(set(want))


def test_one_of_each_group_stays(spark):
    text = "a b c d e f g h i j k l m n o p q r s t u v w x y z"
    docs = _docs(spark, [text, text, text + " end", None, "", "other words here"])
    docs = docs.union(docs.where("doc_id = 0"))
    kept = near_dedup.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4, 5]
    assert near_dedup.keep_one_each(docs.limit(0)).count() == 0


def test_secret_kinds_and_masks():
    # Made-up keys: an encoded structure of nine small numbers, and a token header.
    key = bytes([0x30, 63]) + b"\x02\x01\x00" + b"".join(b"\x02\x04" + bytes([i] * 4) for i in range(1, 11))
    encoded = base64.b64encode(key).decode()
    token = base64.urlsafe_b64encode(b'{"alg":"none","typ":"JWT"}').decode().rstrip("=") + ".e30."
    text = f"é password: hunter22 pw token=abc AKIA{'Q' * 16} {'0f' * 12} {encoded} {encoded[:-8]}AAAAAAAA {token}"
    kinds = [k for _, _, k, _ in secret_scan.find_secrets(text)]
    assert kinds == ["assign", "access", "hex", "private_key", "signed_token"]
    masked = secret_scan.mask_secrets(text)
    assert "hunter22" not in masked and encoded not in masked and masked.startswith("é password: [removed]")
    assert secret_scan.find_secrets("") == []


def test_keys_end_where_their_structure_does():
    def number(i, size=4):
        return bytes([2, size]) + bytes([i] * size)

    def string(data):
        return len(data).to_bytes(4, "big") + data

    # Made-up keys of small numbers and repeated letters; their lengths need 0, 1 or 2 padding characters.
    keys = []
    for last in (4, 5, 6):
        body = b"\2\1\0" + b"".join(map(number, range(1, 20))) + number(20, last)
        keys.append(bytes([0x30, 0x81, len(body)]) + body if len(body) > 127 else bytes([0x30, len(body)]) + body)
        keys.append(b"openssh-key-v1\0" + string(b"none") * 2 + string(b"") + b"\0\0\0\1" + string(b"p" * 51) + string(b"k" * 90 + b"k" * last))
    for key in keys:
        encoded = base64.b64encode(key).decode()
        lines = [encoded[i:i + 64] for i in range(0, len(encoded), 64)]
        for between in ("", "\n", "\r\n", "\n    ", "\\n", "\\r\\n", '\\n"\n  "'):
            for after in ("", "\nThen more words", "\\n-----END", " word"):
                text = f"Key:\\n{between.join(lines)}{after}"
                assert secret_scan.mask_secrets(text) == f"Key:\\n[removed]{after}", (between, after)


def test_repeated_key_starts_are_scanned_once():
    # Made-up starts of large keys that never come: each claims more than the text holds, half of it, or a little.
    for size in (b"\x84\0\xff\xff\xff", b"\x83\x04\0\0", b"\x82\x04\xa4"):
        start = b"\x30" + size + b"\2\1\0\2\x82\1\1" + b"\0"
        start = base64.b64encode(start + b"\0" * (-len(start) % 3)).decode()
        for between in ("", "\n"):
            began = time.process_time()
            text = (start * 4 + between) * (1_000_000 // len(start) // 4)
            assert not [s for s in secret_scan.find_secrets(text) if s[2] == "private_key"]
            assert time.process_time() - began < 10


def test_secret_rows_keep_their_columns(spark):
    docs = _docs(spark, [None, "", "secret = abcdef1"])
    assert secret_scan.secret_spans(docs).orderBy("doc_id").select(F.size("spans")).toPandas().iloc[:, 0].tolist() == [0, 0, 1]
    masked = secret_scan.remove_secrets(docs).orderBy("doc_id")
    assert masked.columns == docs.columns
    assert [r["text"] for r in masked.collect()] == [None, "", "secret = [removed]"]


def test_mix_reaches_targets(spark):
    rng = np.random.default_rng(1)
    sources = ["a"] * 60 + ["b"] * 5 + [None] * 20 + ["c"] * 2
    docs = _docs(spark, [_text(rng, int(n)) for n in rng.integers(0, 90, 85)] + [None, ""], source=sources)
    sizes, parts = mixing.mix_sources(docs, [3, 1, 2], block=16)
    taken = parts.groupBy("row").agg(F.sum("words").alias("taken"))
    rows = sizes.join(taken, "row", "left").fillna(0, ["taken"]).toPandas()
    by_source = rows.groupby("source_size").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (by_source["taken"] - by_source["target"]).abs().max() <= 0.5
    assert (rows["taken"] <= 2 * rows["size"]).all()
    assert by_source["target"].sum() == pytest.approx(1.5 * rows["size"].sum())
    mixed = mixing.mixed_documents(docs, [3, 1, 2])
    assert mixed.columns == docs.columns
    whole = rows.merge(parts.groupBy("row", "pass").agg(F.sum("words").alias("words")).toPandas(), on="row")
    assert mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == whole.loc[2 * whole["words"] >= whole["size"], "size"].sum()
    assert mixed.join(docs, "text", "left_anti").where("text is not null").count() == 0
    assert mixing.mixed_documents(docs.limit(0), [3, 1, 2]).count() == 0


def test_mix_of_repeated_rows_and_clashing_names(spark):
    rng = np.random.default_rng(4)
    docs = _docs(spark, [_text(rng, 40) for _ in range(6)], source=["a"] * 6)
    docs = docs.union(docs.where("doc_id < 2")).union(docs.where("doc_id = 0"))
    for name in ("id", "slot", "mark", "row", "_row", "_size", "size", "c0"):
        docs = docs.withColumn(name, F.concat(F.lit(name), F.col("doc_id")))
    # Every row is taken twice, as the targets are capped at twice the size.
    mixed = mixing.mixed_documents(docs, [1], share=2.0)
    assert mixed.columns == docs.columns
    assert sorted(map(tuple, mixed.collect())) == sorted(2 * [tuple(r) for r in docs.collect()])
    kept = near_dedup.keep_one_each(docs.withColumnRenamed("id", "_id"))
    assert sorted((r["doc_id"], r["_id"]) for r in kept.collect()) == [(i, f"id{i}") for i in range(6)]


def _plain_targets(sizes, weights, share, most):
    """Shares by weight, again and again, until no source gets more than it may."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets, full = {}, set()
    while len(targets) < len(names) or full:
        left = share * sum(sizes.values()) - sum(most * sizes[n] for n in targets)
        free = [n for n in names if n not in targets]
        full = {n for n in free if left * weight[n] / sum(weight[m] for m in free) > most * sizes[n]}
        targets |= {n: most * sizes[n] for n in full}
        if not full:
            return targets | {n: left * weight[n] / sum(weight[m] for m in free) for n in free}
    return targets


@pytest.mark.parametrize("sizes", [
    {"a": 300, "b": 100, "c": 200}, {"a": 50, "b": 400, "c": 800}, {"a": 10, "b": 500, "c": 0, None: 90}, {"x": 7},
    {"a": 5, "b": 5, "c": 5, "d": 5, "e": 900, None: 5}])
def test_source_targets_equal_a_plain_loop(spark, sizes):
    rows = spark.createDataFrame([(s, n - n // 2) for s, n in sizes.items()] + [(s, n // 2) for s, n in sizes.items()], "source string, size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(rows, [3, 1, 2], 1.5, 2).collect()}
    assert found == pytest.approx(_plain_targets(sizes, [3, 1, 2], 1.5, 2))


def test_packed_pieces_rebuild_every_document(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rng = np.random.default_rng(2)
    texts = [None, "", "It's l'eau 12 <|endoftext|> ΑΣ", "a\x1cb"] + [_text(rng, int(n)) for n in rng.integers(1, 3000, 40)]
    pieces = packing.pack_documents(_docs(spark, texts), path, with_ids=True).toPandas()
    for i, text in enumerate(texts):
        own = pieces[pieces["doc_id"] == i].sort_values("start")
        ids = [x for part in own["ids"] for x in part]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for _, row in own.iterrows():
            assert zlib.crc32(np.array(row["ids"], "<u4").tobytes()) == row["ids_crc32"] and row["length"] == len(row["ids"])
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert (window["length"].cumsum() - window["length"] == window["offset"]).all()
        total = int(window["length"].sum())
        assert total <= 2048 and total & (total - 1) == 0


def test_toxicity_on_unseen_texts(spark):
    rng = np.random.default_rng(4)
    # Made-up insults mark the toxic texts.
    texts = [_text(rng) + (" grumblehead fizzwit" if i % 5 == 0 else "") for i in range(400)]
    labels = spark.createDataFrame([(i, 0, int(i % 5 == 0)) for i in range(300)], "doc_id long, low_quality int, toxic int")
    docs = _docs(spark, texts + [None, ""])
    chain = toxicity.fit_toxicity(docs, labels, ["low_quality", "toxic"])
    found = toxicity.toxicity(docs, chain).toPandas()
    assert set(found["doc_id"][found["toxic"]]) == set(range(0, 400, 5))
    clean = toxicity.remove_toxic(docs, chain)
    assert clean.columns == docs.columns and clean.count() == 322
    none = toxicity.fit_toxicity(docs, labels.limit(0), ["low_quality", "toxic"])
    assert toxicity.remove_toxic(docs, none).count() == 402


def test_language_of_held_out_texts(spark):
    rng = np.random.default_rng(6)
    # Two made-up languages with endings of their own.
    words = {"xx": [a + "ung" for a in "stra wen kol bra".split()], "yy": [a + "ción" for a in "pa re lo mi".split()]}
    lang = ["xx", "yy"] * 40
    docs = _docs(spark, [" ".join(rng.choice(words[x], 30)) for x in lang] + [None, "", "12 !"], lang=lang + [None] * 3)
    field = language.fit_languages(docs, F.col("doc_id") < 60)
    found = language.document_languages(docs, field).orderBy("doc_id").toPandas()
    assert found["lang_pred"].tolist() == lang + ["und"] * 3
    assert found["score"].between(0, 1).all()


def test_copies_take_one_place_in_the_language_sample(spark, monkeypatch):
    monkeypatch.setattr(language, "FIT_DOCUMENTS", 5)
    monkeypatch.setattr(language, "LanguageField", lambda texts, labels: list(zip(labels, texts)))
    docs = _docs(spark, ["one", "two", "three", "one"] * 8, lang=["xx", "xx", "xx", "yy"] * 8)
    assert sorted(language.fit_languages(docs, F.lit(True))) == [("xx", "one"), ("xx", "three"), ("xx", "two"), ("yy", "one")]


def test_texts_without_letters_have_no_language():
    # Made-up labels: two languages have no text with letters.
    field = language.LanguageField(["the house and the cat"] * 3 + ["das Haus und die Katze"] * 3 + ["", "½ 12"], ["en"] * 3 + ["de"] * 3 + ["fr", "it"])
    found, score = field.predict(pa.array(["½ ² Ⅷ", None, "", "das Haus", "the cat"]))
    assert found == ["und", "und", "und", "de", "en"] and list(score[:3]) == [0, 0, 0]
    assert language.LanguageField(["", "1"], ["fr", "it"]).predict(pa.array(["word"]))[0] == ["und"]


def test_characters_unknown_to_python_get_the_tokenizers_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, ids = Tokenizer.from_file(path), tokens.TokenIds(path)
    # Code points of scripts that are newer than Python's Unicode tables, between ordinary words.
    texts = ["plain words", *("a b" + chr(code) + "c " + chr(code) for code in range(0x10D40, 0x10D90)), "more plain words"]
    assert [i.tolist() for i in ids(texts)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(8)
    score, moves = rng.normal(size=(4, 3)), rng.normal(size=(3, 3))
    paths = list(itertools.product(range(3), repeat=4))
    weight = np.exp([sum(score[t, p[t]] for t in range(4)) + sum(moves[a, b] for a, b in zip(p, p[1:])) for p in paths])
    want = np.array([[weight[[p[t] == c for p in paths]].sum() for c in range(3)] for t in range(4)]) / weight.sum()
    got, _ = language.forward_backward(score, moves, np.ones(4, int))
    assert np.allclose(got, want)


def test_shingling_holds_little_beside_texts_and_sets():
    texts = pa.array([" ".join(str(i * j) for j in range(2000)) for i in range(2000)] + [None, ""])
    tracemalloc.start()
    sets = near_dedup.shingle_sets(texts, 5)
    held, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(sets) == 2002 and peak - held < 4 * texts.nbytes
    for at in (0, 999, 1999, 2000, 2001):
        assert (sets[at] == near_dedup.shingle_sets(texts.slice(at, 1), 5)[0]).all()


def test_encoding_many_texts_takes_little_memory():
    encode = tokens.TokenIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [f"Word {i} of a text that is made up, line after line. " * 20 for i in range(3000)]
    encode(texts[:1])
    tracemalloc.start()
    found = encode(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80e6 and all(np.array_equal(found[i], encode([texts[i]])[0]) for i in (0, 1234, 2999))
