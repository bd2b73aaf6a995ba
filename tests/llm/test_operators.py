"""Corpus operators against brute-force versions, exact round trips and held-out likelihood. All texts are made up."""

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ventasol.llm import archives, bpe, fingerprints, maxent, near_duplicates as near, packing, pages, quality, repeats, urls
from ventasol.llm.near_duplicates import near_duplicates
from ventasol.llm.queries import tokenizer_file
from ventasol.llm.text import Words, buffers

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string, votes string, places string"


def made_up_texts() -> list[str | None]:
    pick = random.Random(5)
    words = ["".join(pick.choice("abcdeéo") for _ in range(pick.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(pick.choice(words) for _ in range(n))
    passage, base = text(60), text(150)
    out = [text(pick.randint(60, 200)) + "." for _ in range(40)]
    for _ in range(12):  # near copies
        copy = base.split()
        copy[pick.randrange(150)] = pick.choice(words)
        out.append(" ".join(copy))
    out += [text(30) + "\n" + passage + " " + text(30) for _ in range(5)] + [passage, passage, out[0], out[0].upper()]
    return [*out, None, "", " ", "\n\t", "a", "A", "a b", text(9000), "x" * 50_000, "é" * 9, "<|endoftext|> a"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", None, "y") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(t or "" for t in made_up_texts()))


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    rows = df.collect()
    out = {r[key]: r for r in rows}
    assert len(out) == len(rows)
    return out


def near_groups(texts):
    """Per text its number of two-word shingles and the smallest id of its group, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = set(zip(words, words[1:])) or {tuple(words)} - {()}
    root = {i: i for i in sets}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    for _ in sets:
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
        if all(root[i] == root[j] for i, j in links):
            break
    return {i: (len(s), root[i]) for i, s in sets.items()}


def test_near_duplicates_equal_brute_force(docs, texts, nothing):
    found = by_id(near_duplicates(docs, shingle=2, percent=80))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (size, root, root == i) for i, (size, root) in near_groups(texts).items()}
    assert near_duplicates(nothing).count() == 0


def test_separate_links_within_families_of_templated_texts(spark):
    pick = random.Random(3)
    texts = {}
    for family in range(4):
        # Two texts that are 82 % alike by the template alone, among many that are up to 74 % like them and each other.
        for changes in [10] * 250 + [5] * 2:
            words = [f"word{family}x{k}" for k in range(200)]
            for k in pick.sample(range(0, 200, 2), changes):
                words[k] = f"own{len(texts)}x{k}"
            texts[len(texts)] = " ".join(words)
    expected = near_groups(texts)
    assert len({root for _, root in expected.values()}) < len(texts)
    found = by_id(near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), shingle=2, percent=80))
    assert {i: r.component_id for i, r in found.items()} == {i: root for i, (_, root) in expected.items()}


def test_large_family_of_near_copies_is_not_compared_pair_by_pair(spark, monkeypatch):
    pick = random.Random(4)
    texts = {}
    for i in range(400):  # made-up copies of one text, 70 to 90 % like each other
        words = [f"word{k}" for k in range(200)]
        for k in pick.sample(range(0, 200, 2), pick.randint(3, 8)):
            words[k] = f"own{i}x{k}"
        texts[i] = " ".join(words)
    compared, between = [], near._between_groups
    monkeypatch.setattr(near, "_between_groups", lambda *args: compared.append(between(*args)) or compared[0])
    found = by_id(near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), shingle=2, percent=80))
    assert {i: r.component_id for i, r in found.items()} == {i: root for i, (_, root) in near_groups(texts).items()}
    assert compared[0].count() < 10 * len(texts)


def test_repeated_passages_equal_brute_force(docs, texts, nothing):
    first = {}
    words = {i: WORD.findall(t) for i, t in texts.items()}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k:k + 13]), i)
    found = by_id(repeats.removal_report(docs, 13))
    for i, w in words.items():
        keep = [True] * len(w)
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < i:
                keep[k:k + 13] = [False] * 13
        kept = " ".join(x for x, y in zip(w, keep) if y)
        assert tuple(found[i]) == (i, len(w), keep.count(False), hashlib.sha256(kept.encode()).hexdigest())
    assert repeats.removal_report(nothing).count() == 0


def test_cutting_repeats_keeps_columns_and_untouched_texts(docs, texts):
    cut = by_id(repeats.drop_repeats(docs, 50))
    assert cut[3].text == texts[3] and cut[3].n_words == "x" and cut[3].places == "y"
    assert len(cut) == len(texts)


def test_texts_without_repeats_are_not_shuffled(spark, docs):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        cut = repeats.drop_repeats(docs.coalesce(1), 50).withColumn("task", F.spark_partition_id())
        assert len({r.task for r in cut.where("doc_id < 40").collect()}) == 1
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_parts_of_long_texts_join_exactly():
    from tokenizers import Tokenizer

    own, reference = bpe.load(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    pick = random.Random(7)
    pieces = ["a", "the", "ing", " ", "  ", "\n", "\n\n", "'s", "'", "'re", "!", "==", "12", "é", "文字", "<|endoftext|>", " ", "x" * 9]
    for _ in range(2000):
        text = "".join(pick.choice(pieces) for _ in range(pick.randint(0, 60)))
        parts = bpe.split(own, text, pick.choice([4, 7, 16, 33]))
        ids = bpe.merge(own, [(own.encode_to_numpy(t, allowed_special="all"), join) for t, join in parts])
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids


def test_encoding_round_trip(docs, texts, nothing):
    decode = lambda ids: (len(ids), bpe.load(tokenizer_file()).decode(ids.tolist()))
    encode = lambda df: bpe.encode_documents(df, tokenizer_file(), decode, "n long, back string", size=1000)
    assert {i: r.back for i, r in by_id(encode(docs)).items()} == texts
    assert encode(nothing).count() == 0


def test_packing_fills_sequences_without_gaps(docs, texts, nothing):
    own = bpe.load(tokenizer_file())
    placed = packing.pack(docs, tokenizer_file(), capacity=256).collect()
    documents, sequences = {}, {}
    for r in placed:
        documents.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in texts.items():
        ids, at = np.array([*own.encode(text, allowed_special="all"), 2], "<u4"), 0
        for k, r in enumerate(sorted(documents[i], key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (k, at, zlib.crc32(ids[at:at + r.length]))
            assert r.length == 256 or k == 0
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    room = []  # first-fit decreasing, document by document
    for length in sorted((r.length for r in placed), reverse=True):
        fits = next((k for k, free in enumerate(room) if free >= length), None)
        if fits is None:
            room.append(256 - length)
        else:
            room[fits] -= length
    assert len(sequences) <= len(room) + 1
    assert packing.pack(nothing, tokenizer_file()).count() == 0


def test_quality_measures_and_verdicts(spark, nothing):
    pick = random.Random(1)
    prose = lambda: " ".join("".join(pick.choice("abcdefg") for _ in range(pick.randint(2, 9))) for _ in range(80))
    rows = [(i, prose()) for i in range(60)] + [(60 + i, prose().upper().replace(" ", "!! ")) for i in range(6)]
    rows += [(70 + i, prose().replace(" ", "%%% ")) for i in range(6)]
    rows += [(80, None), (81, ""), (82, "a b c a b c #|\nx\nx\n \n"), (83, "é b c " * 30)]
    found = by_id(quality.rate(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all(found[i].kept for i in range(60)) and not any(found[i].kept for i in found if i >= 60)
    assert tuple(found[82])[1:7] == (9, 10, 2, 1, 6, True)
    assert tuple(found[83])[1:7] == (90, 90, 0, 0, 90, True) and found[80].n_words == found[81].n_words == 0
    kept = quality.keep_good(spark.createDataFrame([(*r, "v") for r in rows], "doc_id long, text string, _votes string"))
    assert {r.doc_id for r in kept.collect()} == set(range(60)) and kept.columns == ["doc_id", "text", "_votes"]
    assert quality.rate(nothing).count() == 0 and quality.keep_good(nothing).count() == 0


PROSE = "Ther and the ineres of thationer was, and therst ineder thinon reth."


def labelled_page(k: int) -> str:
    return (f'<html><head><title>T{k}</title></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/b">About</a></li></ul></nav>'
            f'<div class="ad">Buy {k} now.</div><article><h1>Title {k}</h1><p>{PROSE}<br>More&amp;more<p>{PROSE}</p></article>'
            f"<footer>&copy; {k}</footer></body></html>")


def test_page_texts(spark):
    rows = [(k, "u", labelled_page(k)) for k in range(30)] + [
        (30, None, None), (31, "u", ""),
        (32, "u", f'<div id="menu"><a href="/">Home</a></div><div id="content"><h1>Head</h1><p>{PROSE}</p></div><div class="comments"><p>{PROSE}</p></div>'),
        (33, "u", f'<article><h1>Head</h1><p>{PROSE}</p><ul><li>one</ul><form><p>{PROSE}</p></form><script>"</p>"</script></article>')]
    found = by_id(pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert all(found[k].text == f"Title {k} {PROSE} More&more {PROSE}" for k in range(30))
    assert [found[k].text for k in range(30, 34)] == ["", "", f"Head {PROSE}", f"Head {PROSE} one"]
    assert found[33].n_chars == len(found[33].text)
    assert pages.main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_tree_marginals_equal_enumeration():
    parent, depth = np.array([-1, 0, 0, 1, 1]), np.array([0, 1, 1, 2, 2])
    noise = np.random.default_rng(0)
    own, links = noise.normal(size=(5, 2)), noise.normal(size=(5, 2, 2))
    total, content = 0.0, np.zeros(5)
    for code in range(32):
        label = [code >> k & 1 for k in range(5)]
        weight = np.exp(sum(own[k, label[k]] for k in range(5)) + sum(links[k, label[parent[k]], label[k]] for k in range(1, 5)))
        total, content = total + weight, content + weight * np.array(label)
    assert np.allclose(pages.marginals(parent, depth, own, links), content / total)


def test_archive_round_trip(spark):
    rows = [(5, "http://a/\r\nx", "same"), (3, "http://b/", "same"), (4, None, ""), (7, "u", None), (-2, "u", "é\r\n\r\n"), (9, "u", "x" * 100_000)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    written = archives.write_archives(table)
    found = by_id(archives.read_archives(written), "page_id")
    for page, _, text in rows:
        data = (text or "").encode()
        assert found[page].payload_bytes == len(data)
        assert found[page].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert {k: (r.record_type, r.refers_to) for k, r in found.items() if r.refers_to is not None} == {5: ("revisit", 3), 7: ("revisit", 4)}
    assert bytes(found[-2].payload).decode() == "é\r\n\r\n" and found[5].payload is None
    assert archives.read_archives(archives.write_archives(table.limit(0))).count() == 0


def test_url_verdicts(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    rows = [(1, "http://a.Example.NET/en/1?x"), (2, "https://example.net/de"), (3, "http://badexample.net"), (4, None), (5, "no url"),
            (6, "http://pills.example.com/de"), (7, "http://notnet/")]
    found = by_id(urls.judge(spark.createDataFrame(rows, "page_id long, url string"), rules), "page_id")
    assert tuple(found[1]) == (1, "a.example.net", "/en/1", "example.net/en/", "allow")
    assert [found[k].rule for k in (2, 3, 4, 5, 6, 7)] == ["net/", None, None, None, None, None]
    assert (found[4].host, found[5].path) == ("", "") and all(r.verdict in ("allow", "block") for r in found.values())
    assert urls.judge(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0


def test_mined_rules_follow_labels(spark):
    labels = [(["host:pills", "path:en"], "block")] * 5 + [(["host:news", "path:en"], "allow")] * 5
    mined = urls.mine(spark.createDataFrame(labels, "tokens array<string>, verdict string"))
    sets = spark.createDataFrame([(["host:pills", "host:www"],), (["host:news", "path:de"],), (["other"],)], "tokens array<string>")
    assert {r.tokens[0] + r.mined for r in urls.predict(sets, mined).collect()} == {"host:pillsblock", "host:newsallow", "otherallow"}


def test_fingerprints(docs, texts, nothing):
    found = by_id(fingerprints.edit_report(docs))
    order = sorted(texts, reverse=True)
    for i, after in zip(order, order[1:] + order[:1]):
        text, half = texts[i], len(texts[i]) // 2
        edited = text[:len(text) - half] + texts[after][:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[i].fingerprint == found[i].edited_fingerprint) == (text == edited)
    prints = {texts[i]: r.fingerprint for i, r in found.items()}
    assert len(set(prints.values())) == len(prints) == len(set(texts.values()))
    a, b = fingerprints.fingerprints(pa.array(["one two\nthree four\nfive six", "one two\nthree 4\nfive six"]))
    assert fingerprints.edited_paragraphs(a, b) == [1] and 0 < fingerprints.likeness(a, b) < 1
    assert fingerprints.edit_report(nothing).count() == 0


def test_scores_on_held_out_texts(spark, nothing):
    pick = random.Random(2)
    tongues = [[f"{x}{k}" for k in range(40)] for x in "uvw"]
    rows = [(i, " ".join(pick.choice(tongues[i % 3]) for _ in range(100))) for i in range(300)] + [(300, None), (301, "never Seen")]
    found = by_id(maxent.score(spark.createDataFrame(rows, "doc_id long, text string")))
    unseen = [r for i, r in found.items() if r.held_out and i < 300]
    assert len(unseen) > 20 and sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)
    assert found[300].n_tokens == 1 and found[300].n_known == 1
    assert maxent.score(nothing).count() == 0


def test_pipeline_stages_keep_columns(spark, tmp_path):
    table = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    columns = spark.read.parquet(f"{table}/documents.parquet").columns
    docs = spark.read.parquet(f"{table}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, table)
        assert docs.columns == columns, name
    packed = corpus_pipeline.run(spark, table)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_a_slice_takes_only_its_own_bytes():
    column = pa.array(["one two", None, "drei", "four five"])
    data, at = buffers(column.slice(2, 1))
    assert (data.tobytes(), at.tolist()) == (b"drei", [0, 4])
    assert Words(column.slice(1, 3)).start.tolist() == [0, 4, 9]
