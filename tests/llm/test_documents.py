"""Document operators against brute-force versions, on small texts made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from tiffin.llm import byte_pairs, licences, near_duplicates, packing, passages, quality, toxicity
from tiffin.llm.words import mix
from tiffin.llm.windows import compact_windows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, value string, k1 string"


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 8))) for _ in range(count)]


def docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "en", f"s{k % 3}", None if t is None else len(t), 0, "x", "y") for k, t in enumerate(texts)], SCHEMA)


def odd_texts() -> list[str | None]:
    base = words(300, 1)
    texts = [None, "", "  \n\t ", "one", "one", "One two", "one two three", "x" * 3000, "é Ü ß 　 \x1f z"]
    for k in range(24):
        edited = list(base)
        for at in random.Random(k).sample(range(300), k):
            edited[at] = f"new{k}x{at}"
        texts.append(" ".join(edited))
    return [*texts, " ".join(base), " ".join(base).upper(), " ".join(words(20_000, 2)), " ".join(words(80, 3))]


def shingles(text: str | None, size: int) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(found[k:k + size]) for k in range(max(1, len(found) - size + 1))) if found else frozenset()


def components(count: int, links) -> list[int]:
    root = list(range(count))
    for _ in range(count):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, size, percent):
    texts = odd_texts()
    sets = [shingles(t, size) for t in texts]
    links = [(a, b) for b in range(len(sets)) for a in range(b) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = components(len(sets), links)
    got = near_duplicates.near_duplicates(docs(spark, texts), size, percent).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(k, len(sets[k]), root[k], root[k] == k) for k in range(len(sets))]


def test_near_duplicates_of_the_documents_table(spark, sf):
    table = spark.read.parquet(f"{sf}/documents.parquet").orderBy("doc_id").collect()
    sets = [shingles(r.text, 3) for r in table]
    holders: dict = {}
    for k, s in enumerate(sets):
        for shingle in s:
            holders.setdefault(shingle, []).append(k)
    pairs = {(a, b) for h in holders.values() if len(h) < 200 for i, b in enumerate(h) for a in h[:i]}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root = components(len(sets), links)
    got = near_duplicates.document_near_duplicates(spark, sf).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == [table[k].doc_id for k in root]


def test_compact_windows_equal_a_search_of_all_positions():
    rng = np.random.default_rng(0)
    for _ in range(50):
        first = np.concatenate([[0], np.cumsum(rng.integers(0, 40, 4))])
        hashes, span = rng.integers(0, 1 << 62, first[-1]).astype(np.uint64), int(rng.integers(2, 12))
        values = mix(hashes ^ mix(np.array([5], np.uint64)))
        expected = set()
        for start, end in zip(first[:-1], first[1:]):
            for at in range(start, end):
                low = max((k + 1 for k in range(start, at) if values[k] < values[at]), default=start)
                high = min((k - 1 for k in range(at + 1, end) if values[k] < values[at]), default=end - 1)
                if high - low + 1 >= span:
                    expected.add((at, low, high))
        assert {tuple(map(int, w)) for w in zip(*compact_windows(hashes, first, 5, span)[1:])} == expected


def test_repeated_passages_are_cut_from_all_but_one(spark):
    shared, edited, short = words(70, 10), words(70, 11), words(40, 12)
    other = list(edited)
    other[35] = "changed"
    texts = [" ".join([*words(60, 20 + k), *shared, *words(50 + k, 50 + k)]) for k in range(12)]
    texts += [" ".join([*words(90, 80), *edited]), " ".join([*other, *words(95, 81)])]
    texts += [" ".join([*words(90, 82 + k), *short]) for k in range(2)] + [None, "", "few words", " ".join(words(200, 90))]
    table = docs(spark, texts)
    found = passages.repeated_passages(table)
    rows = found.collect()
    assert len({r.doc_id for r in rows if r.doc_id < 12}) == 11
    assert len({r.doc_id for r in rows if r.doc_id in (12, 13)}) == 1
    assert {r.doc_id for r in rows} <= set(range(14))
    for r in rows:
        if r.doc_id < 12:
            assert texts[r.doc_id][r.start:r.end] == " ".join(shared)
    left = {r.doc_id: r for r in passages.cut_passages(table, found).collect()}
    assert sum(" ".join(shared) in left[k].text for k in range(12)) == 1
    assert [left[k].text for k in range(14, 20)] == texts[14:]
    assert all(left[k].n_chars == len(left[k].text) for k in range(14))


def test_passages_of_lines_that_shorter_documents_have_too(spark):
    texts, held = [], []
    for k in range(12):
        lines = [words(12, 1000 * k + n + 200) for n in range(5)]
        passage = sum(lines, [])
        edited = list(passage)
        edited[30] = "changed"
        texts += [" ".join([*words(20, 1000 * k + 10 * n + j + 300), *line, *words(20, 1000 * k + 10 * n + j + 400)])
                  for n, line in enumerate(lines) for j in range(4)]
        held.append((len(texts), len(texts) + 1, len(texts) + 2))
        texts += [" ".join([*words(80 + 40 * j, 1000 * k + j + 500), *copy]) for j, copy in enumerate((passage, passage, edited))]
    found = {r.doc_id for r in passages.repeated_passages(docs(spark, texts)).collect()}
    assert found == {doc for _, *copies in held for doc in copies}


def test_a_line_said_again_and_again_makes_few_windows(spark):
    line = words(12, 30)
    texts = [" ".join([*words(60, 31 + k), *(line * 40), *words(55 + k, 41 + k)]) for k in range(3)]
    table = docs(spark, texts)
    batch = pa.RecordBatch.from_pydict({"doc": [0, 1, 2], "text": texts})
    assert sum(map(len, passages._windows(iter([batch]), 46))) < 120
    found = passages.repeated_passages(table).collect()
    assert len({r.doc_id for r in found}) == 2
    assert all(texts[r.doc_id][r.start:r.end] == " ".join(line * 40) for r in found)


def test_token_ids_equal_the_reference_encoder(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "a" * 3000, "ab" * 700, " " * 2000 + "x", "\n\n \t x", "日本語テキスト" * 300, "<|endoftext|>",
             "it's we'll I'D", *("".join(rng.choices("abc de\n!1é", k=900)) for _ in range(20))]
    encoder = tiktoken.Encoding("own", pat_str=byte_pairs.PIECES, mergeable_ranks=byte_pairs.byte_pairs(
        byte_pairs.rank_file()).ranks, special_tokens={})
    encoded = docs(spark, texts).select("doc_id", byte_pairs.encode_text(byte_pairs.F.col("text")).alias("ids"))
    for row in encoded.withColumn("back", byte_pairs.decode_ids(byte_pairs.F.col("ids"))).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == encoder.encode_ordinary(text)
        assert bytes(row.back) == text.encode()


def test_texts_are_cut_as_the_pattern_says():
    rng = random.Random(4)
    chars = [chr(c) for c in [*range(0xD800), *range(0xE000, 0x10000)]]
    mixed = ["".join(rng.choices([*"ab1 \n'!", rng.choice(chars)], k=40)) for _ in range(2000)]
    split = byte_pairs.Splitter()
    for text in ["a".join(chars), " ".join(chars), "1".join(chars), *mixed, "we'll see \U0001F600\U0001F600 \U00020000a 12"]:
        assert split(text) == regex.findall(byte_pairs.PIECES, text)


def test_pieces_fill_sequences_without_gaps(spark, sf):
    table = spark.read.parquet(f"{sf}/documents.parquet")
    got = packing.packed_documents(table).toPandas().sort_values(["sequence_id", "offset"])
    total = got.groupby("sequence_id")["length"]
    assert (got["offset"] == total.cumsum() - got["length"]).all() and total.sum().max() <= packing.LENGTH
    assert total.ngroups <= -(-got["length"].sum() // packing.LENGTH) * 1.01
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    expected = set()
    for row in table.collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), packing.LENGTH)):
            part = ids[start:start + packing.LENGTH]
            expected.add((row.doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert set(got[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == expected


def test_plan_places_every_length_once():
    counts = {4096: 3, 3000: 7, 1096: 5, 600: 20, 7: 1000, 1: 3}
    plan = packing.plan_sequences(counts)
    used: dict[int, list] = {}
    for size, count in counts.items():
        rows = sorted(r for r in plan.tolist() if r[0] == size)
        ends = [r[1] for r in rows[1:]] + [count]
        for (_, rank, first, offset), end in zip(rows, ends):
            for k in range(end - rank):
                used.setdefault(first + k, []).append((offset, size))
    assert sum(map(len, used.values())) == sum(counts.values())
    for places in used.values():
        at = 0
        for offset, size in sorted(places):
            assert offset == at
            at += size
        assert at <= packing.LENGTH


def test_toxicity_on_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    got = toxicity.document_toxicity(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").toPandas()
    got = got[got["held_out"]]
    assert (got["predicted"] == got["toxic"]).mean() > 0.95
    assert got["score"].between(0, 1).all()


def test_quality_on_labelled_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    got = quality.document_quality(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").toPandas()
    assert (got["kept"] == (got["quality"] == 1)).mean() > 0.97


def test_quality_of_documents_without_a_known_label(spark, data_root):
    """A fifth of the labels is kept back; their documents teach as unlabelled ones only."""
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    model = quality.train_quality(documents, labels.where(~toxicity.held_out()))
    got = (documents.join(labels.where(toxicity.held_out()), "doc_id")
           .select("quality", quality.quality_score(model).alias("score")).toPandas())
    assert len(got) > 500 and ((got["score"] >= 0.5) == (got["quality"] == 1)).mean() > 0.97
    odd = docs(spark, odd_texts())
    scores = odd.select(quality.quality_score(model), toxicity.held_out()).toPandas().iloc[:, 0]
    assert len(scores) == odd.count() and scores.between(0, 1).all()


def test_quality_views_teach_each_other():
    """What all rows teach is the same however they are dealt over tasks, and helps a view without labels of its own."""
    rng = np.random.default_rng(5)
    truth = rng.integers(0, 2, 4000)
    views = []
    for width in quality.WIDTHS:
        view = np.zeros((len(truth), width), np.float32)
        view[np.arange(len(truth)), truth * 10 + rng.integers(0, 10, len(truth))] = 1
        views.append(view)
    labelled = slice(0, 60)

    def teach(model, parts=1):
        cuts = np.array_split(np.arange(60, len(truth)), parts)
        return [sum(s) for s in zip(*(quality.taught_sums(model, iter([[v[c] for v in views]])) for c in cuts))]

    model = quality.co_train([v[labelled] for v in views], truth[labelled].astype(float), teach)
    for one, many in zip(teach(model), teach(model, 7)):
        assert one[0] > 0 and np.allclose(one, many)
    assert ((model.score(*views) >= 0.5) == truth).mean() > 0.99


def test_licences_in_any_spelling(spark):
    mit = dict(reversed(licences.KNOWN_TEXTS[:9]))["MIT"]
    full = next(t for name, t in licences.KNOWN_TEXTS if name == "MIT" and "Permission" in t)
    texts = [full.replace("<year> <copyright holders>", "2021 Some Body").upper(), f"Prose.\n  {mit.lower()}  \nMore prose.",
             "Licenced under the Apache Licence -- version 2.0", "All about the license of a pub.", None, "",
             f"{full}\n\nAnd more."]
    got = {(r.doc_id, r.licence, r.scope) for r in licences.find_licences(docs(spark, texts), licences.known_licences(spark)).collect()}
    assert got == {(0, "MIT", "document"), (1, "MIT", "notice"), (2, "Apache-2.0", "document"), (6, "MIT", "notice")}


def test_full_licence_texts(spark):
    known = {}
    for name, text in licences.standard_texts():
        known[name] = max(known.get(name, ""), text, key=len)
    names = sorted(known)
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause"} <= set(names)
    texts = [known[name] for name in names] + [f"Before.\n\n{known[name]}\n\nAfter." for name in names]
    got = {(r.doc_id, r.licence, r.scope) for r in licences.find_licences(docs(spark, texts), licences.known_licences(spark)).collect()}
    assert {(k, name, "document") for k, name in enumerate(names)} <= got
    assert {(k + len(names), name, "notice") for k, name in enumerate(names) if "\n\n" in known[name]} <= got


def test_empty_tables_and_odd_texts(spark, sf):
    empty, odd = docs(spark, []), docs(spark, odd_texts())
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    toxic = toxicity.train_toxicity(empty.select("doc_id", "text").join(labels, "doc_id"))
    good = quality.train_quality(empty, labels)
    for table in (empty, odd):
        count = table.count()
        assert near_duplicates.near_duplicates(table).count() == count
        assert table.where(toxicity.toxicity_score(toxic) == 0).count() == count
        assert table.where(quality.quality_score(good) == 1).count() == count
        assert passages.cut_passages(table, passages.repeated_passages(table)).count() == count
        assert packing.packed_documents(table).select("doc_id").distinct().count() == count
