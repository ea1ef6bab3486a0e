"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests. Rows include nulls, empty texts, repeats and columns whose
names clash with those the operators use inside.
"""

from __future__ import annotations

import collections
import gzip
import hashlib
import itertools
import os
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from tickflow.llm import bpe, decontamination, hosts, language, licenses, near_duplicates, quality, repeated_lines, samples, toxicity, warc
from tickflow.llm.components import connected_components
from tickflow.llm.queries import rank_file
from tickflow.llm.scratch import Scratch

SCHEMA = "doc_id long, text string, lang string, source string, component long, pos int, words string, id long"


def documents(spark, texts, **columns):
    """A documents table with clashing extra columns; ``texts`` are numbered from 0."""
    rows = [(i, text, columns.get("lang", [None] * len(texts))[i], columns.get("source", ["a"] * len(texts))[i], 1, 2, "x", 3) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n, vocabulary=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


ODD = [None, "", " \n\t ", "one", "one", "ß é 日本 🙂", "x" * 300_000]


def shingles(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))) if w]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def components(nodes, edges):
    smallest = {n: n for n in nodes}
    for _ in nodes:
        for a, b in edges:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return smallest


def edited(words, seed, share):
    draw = random.Random(seed)
    return " ".join(f"n{draw.random()}" if draw.random() < share else w for w in words.split())


def test_near_duplicates_match_brute_force(spark):
    base = prose(1, 150)
    texts = [*ODD, base, base.upper(), *[edited(base, s, 0.01) for s in range(25)], *[edited(base, s, 0.05) for s in range(25)], *[prose(s, 80) for s in range(2, 20)]]
    sets = [shingles(t) for t in texts]
    near = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = components(range(len(texts)), near)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.link_near_duplicates(documents(spark, texts), percent=85).collect()}
    assert found == {i: (len(sets[i]), expected[i]) for i in range(len(texts))}


@pytest.mark.parametrize("percent", [11, 50, 60, 80, 85, 100])
def test_bands_keep_the_miss_probability(percent):
    bands, rows = near_duplicates.band_shape(percent / 100, 1e-6)
    assert (1 - (percent / 100) ** rows) ** bands <= 1e-6 and bands * rows <= near_duplicates.SIGNATURE


def test_pairs_of_low_similarity_are_linked(spark):
    texts = [text for i in range(60) for text in (prose(i, 200), edited(prose(i, 200), i, 0.05))]
    sets = [shingles(t) for t in texts]
    near = [(a, a + 1) for a in range(0, len(texts), 2) if 100 * len(sets[a] & sets[a + 1]) >= 60 * len(sets[a] | sets[a + 1])]
    found = {r.doc_id: r.component_id for r in near_duplicates.link_near_duplicates(documents(spark, texts), percent=60).collect()}
    assert len(near) > 20 and found == components(range(len(texts)), near)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (100, 101)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), Scratch(spark, "test"), "c")
    nodes = {n for e in edges for n in e}
    expected = {n: c for n, c in components(nodes, edges).items() if n != c}
    assert {r.node: r.component for r in found.collect()} == expected


def test_posterior_limits_follow_the_miss_probability():
    loose, strict = near_duplicates.least_matches(0.85, 1e-3), near_duplicates.least_matches(0.85, 1e-9)
    assert loose == sorted(loose) and all(a > b for a, b in zip(loose, strict, strict=True))


def repeats(texts, min_words):
    """Lines of every run of enough words that also occurs earlier."""
    lines = [[] if t is None else t.split("\n") for t in texts]
    first, gone = {}, collections.defaultdict(set)
    for i, doc in enumerate(lines):
        for a in range(len(doc)):
            for b in range(a + 1, len(doc) + 1):
                run = tuple(x.strip(" ") for x in doc[a:b])
                if sum(len(x.split()) for x in run) >= min_words and first.setdefault(run, (i, a)) != (i, a):
                    gone[i] |= set(range(a, b))
    return ["\n".join(x for k, x in enumerate(doc) if k not in gone[i]) if texts[i] is not None else None for i, doc in enumerate(lines)]


def test_repeated_lines_match_brute_force(spark):
    draw = random.Random(4)
    pool = [prose(s, draw.randrange(0, 9)) for s in range(6)]
    texts = [*ODD, *["\n".join(draw.choice([*pool, f"only {s} {k}"]) for k in range(draw.randrange(1, 14))) for s in range(60)]]
    found = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(documents(spark, texts), min_words=12).collect()}
    assert found == dict(enumerate(repeats(texts, 12)))


def test_line_ends_do_not_hide_repeats(spark):
    lines = [prose(s, 10) for s in range(6)]
    texts = ["\n".join(lines), "\r\n".join([*lines, "new"]), "\n".join(f"\t{line} \t" for line in lines) + "\nlast"]
    found = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(documents(spark, texts)).collect()}
    assert found == {0: texts[0], 1: "new", 2: "last"}


def test_leaks_match_brute_force(spark):
    items = [prose(900 + s, n) for s, n in enumerate((3, 8, 30, 90, 400))] + [None, "", "w1 w2"]
    texts = [*ODD, *[f"{prose(s, 300)} {edited(items[s % 5], s, 0.02 * (s % 4))} {prose(s + 50, 200)}" for s in range(30)]]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    holds = {}
    for item, text in enumerate(items):
        size = min(5, len((text or "").split()))
        grams = lambda t, n=size: {tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())[i : i + n]) for i in range(len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())) - n + 1)}
        if size:
            for i, doc in enumerate(texts):
                if (share := len(grams(text) & grams(doc)) / len(grams(text))) >= 0.8:
                    holds[i, item] = share
    found = {(r.doc_id, r.item_id): r.containment for r in decontamination.find_leaks(documents(spark, texts), bench).collect()}
    assert found == pytest.approx(holds)


def test_license_phrases_and_passages(spark):
    passage = next(t for t, label in licenses.PASSAGES.items() if label == "bsd")
    cut = " ".join(w for i, w in enumerate(passage.split()) if i != 12)
    texts = [*ODD, "The MIT License, or the Apache-License; mit license", "gnu general public", f"a b c {cut} d", "GNU General Public License"]
    rows = {r.doc_id: r for r in licenses.license_spans(documents(spark, texts)).collect()}
    spans = lambda i: sorted((s.label, s.phrase, s.first) for s in rows[len(ODD) + i].spans)
    assert [len(rows[i].spans) for i in range(len(ODD))] == [0] * len(ODD)
    assert spans(0) == [("apache", True, 5), ("mit", True, 1), ("mit", True, 7)]
    assert spans(1) == [] and spans(3) == [("gpl", True, 0)]
    assert spans(2) == [("bsd", False, 3)]


def test_text_measures_match_brute_force(spark):
    texts = [*ODD, "a b c a b c d", "a a a a", "x # y\n\nx # y\n x # y", prose(3, 200, 5)]
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in hosts.text_measures(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        windows = collections.Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert found[i] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_long_text_without_repeats_has_no_repeated_words(spark):
    # The hashes of "4620409 x y" and "14532794 x y" agree in their lowest 46 bits.
    text = " ".join(["4620409 x y", *[f"a{i}" for i in range(70_000)], "14532794 x y", *[f"b{i}" for i in range(70_000)]])
    assert hosts.text_measures(documents(spark, [text])).first().n_repeat_words == 0


def test_one_bad_document_does_not_condemn_a_small_host(spark):
    good, bad = prose(1, 80), "too short"
    texts = [bad if i % 10 == 0 else f"{good} {i}" for i in range(200)]
    rows = hosts.judge_hosts(documents(spark, texts, source=[f"h{i}" for i in range(200)])).collect()
    assert all(r.host_kept and abs(r.host_rate - 0.1) < 0.01 for r in rows)
    # Hosts of ten documents that are wholly bad or nearly clean: their own documents count, one bad document is forgiven.
    source = [f"h{i // 10}" for i in range(200)] + ["new"]
    texts = [bad if i < 40 or i % 40 == 0 else f"{good} {i}" for i in range(200)] + [bad]
    kept = {r.source: r.host_kept for r in hosts.judge_hosts(documents(spark, texts, source=source)).collect()}
    assert {host for host, good in kept.items() if not good} == {"h0", "h1", "h2", "h3"}


def test_the_prior_finds_how_far_hosts_differ():
    draw = random.Random(9)
    sums = [0, 0, 0, 0, 0]
    for _ in range(20_000):
        n, rate = draw.randrange(1, 12), draw.betavariate(2, 8)
        x = sum(draw.random() < rate for _ in range(n))
        sums = [a + b for a, b in zip(sums, (1, n, x, n * n, x * x / n))]
    mean, weight = hosts.beta_prior(*sums)
    assert abs(mean - 0.2) < 0.01 and 8 < weight < 12.5


def test_too_many_label_values_are_refused(spark):
    labels = spark.range(1200).selectExpr("id doc_id", "id grade")
    with pytest.raises(ValueError, match="more than"):
        samples.labelled_sample(documents(spark, ["x"]), labels, F.col("grade"), 5)
    assert samples.labelled_sample(documents(spark, ["x"] * 300), labels.where("grade < 300"), F.col("grade"), 5).count() == 300


def test_bad_hosts_lose_good_documents_too(spark):
    good, bad = prose(5, 80), "too short"
    source = ["good"] * 40 + ["bad"] * 40 + ["new"] + [None]
    texts = [good] * 39 + [bad] + [bad] * 39 + [good] + [bad] + [None]
    rows = {r.doc_id: r for r in hosts.judge_hosts(documents(spark, texts, source=source)).collect()}
    assert rows[0].host_kept and not rows[79].host_kept and rows[79].failed == []
    assert rows[80].host_rate < 1  # one bad document of a new host weighs less than forty


@pytest.fixture(scope="module")
def tiktoken_encoding():
    with open(rank_file(), "rb") as lines:
        ranks = bpe.parse_ranks(lines.read().splitlines())
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_bpe_equals_tiktoken_and_round_trips(spark, tiktoken_encoding):
    draw = random.Random(6)
    bits = ["a", "e", "th", " ", "  ", "\n", "é", "ß", "日本", "🙂", "'s", "1", "!!", "the ", "ing", "zz", "<|endoftext|>"]
    texts = [*ODD, " " * 5000, *["".join(draw.choices(bits, k=draw.randrange(40))) for _ in range(400)]]
    rows = {r.doc_id: r for r in bpe.decode(bpe.encode(documents(spark, texts), rank_file()), rank_file()).collect()}
    for i, text in enumerate(texts):
        ids = memoryview(bytes(rows[i].tokens)).cast("I").tolist()
        assert ids == tiktoken_encoding.encode_ordinary(text or "") and rows[i].text == (text or "")


def test_long_texts_are_split_alike_in_windows(tiktoken_encoding, monkeypatch):
    monkeypatch.setattr(bpe, "WINDOW", 7)
    transducer = bpe.Transducer({tiktoken_encoding.decode_single_token_bytes(i): i for i in range(tiktoken_encoding.n_vocab)})
    text = "A  longer text,   it's   split\n\n  in small windows " * 5 + "x" * 40
    assert memoryview(b"".join(transducer.encode(text))).cast("I").tolist() == tiktoken_encoding.encode_ordinary(text)


@pytest.mark.parametrize("size", [256, 300, 1000, 8000])
def test_few_merges_encode_alike_through_dead_ends(tiktoken_encoding, monkeypatch, size):
    monkeypatch.setattr(bpe, "MAX_ARCS", 50)
    ranks = {tiktoken_encoding.decode_single_token_bytes(i): i for i in range(size)}
    expected = tiktoken.Encoding("few", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    transducer, draw = bpe.Transducer(ranks), random.Random(size)
    for _ in range(500):
        text = "".join(draw.choices("aeinorst", k=draw.randrange(60)))
        assert memoryview(b"".join(transducer.encode(text))).cast("I").tolist() == expected.encode_ordinary(text)


def test_utf8_stream_holds_back_unfinished_characters():
    data = "aé日🙂z".encode()
    for size in (1, 2, 3, 5):
        stream = bpe.Utf8Stream()
        parts = [stream.push(data[at : at + size]) for at in range(0, len(data), size)]
        assert "".join(parts) + stream.finish() == "aé日🙂z"
    stream = bpe.Utf8Stream()
    assert stream.push(b"a\xf0\x9f") == "a" and stream.finish() == "�"


def test_archives_round_trip(spark, scratch):
    long = "<p>" + "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 9
    html = [None, "", "short", "short", long, long, "<html>" + "y" * 200_000]
    pages = spark.createDataFrame([(i, f"http://x.example/a b{i}" if i else None, h, "e") for i, h in enumerate(html)], "page_id long, url string, html string, digest string")
    warc.write_pages(pages, f"{scratch}/warc")
    rows = {r.capture_id: r for r in warc.captures(warc.read_records(spark, f"{scratch}/warc")).collect()}
    assert len(rows) == len(html)
    for i, text in enumerate(html):
        data = (text or "").encode()
        row = rows[f"<urn:page:{i}:response>"]
        assert row.response.type == ("revisit" if i == 5 else "response")
        assert row.response.http_length == len(data) and row.response.payload_digest == "sha256:" + hashlib.sha256(data).hexdigest()
        assert bytes(row.response.payload) == (b"" if i == 5 else data)
        assert bytes(row.metadata.payload) == f"page: {i}".encode() and row.request is not None
    assert rows["<urn:page:5:response>"].response.refers_to == "<urn:page:4:response>"


def test_no_record_is_lost_where_the_read_buffer_ends(spark, scratch):
    record = lambda kind, block: b"WARC/1.1\r\nWARC-Type: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (kind, len(block), block)
    request, response = record(b"request", b"GET / HTTP/1.1\r\n\r\n"), record(b"response", b"a page")
    for shift in range(12):  # the buffer of 65,536 bytes ends at each place around the request's blank lines
        filler = record(b"metadata", b"x" * (65_536 + shift - len(record(b"metadata", b"x" * 10_000) + request) + 10_000))
        with gzip.open(f"{scratch}/{shift}.gz", "wb") as file:
            file.write(filler + request + response)
    found = collections.Counter((r.type, bytes(r.payload)) for r in warc.read_records(spark, scratch).where("type != 'metadata'").collect())
    assert found == {("request", b"GET / HTTP/1.1\r\n\r\n"): 12, ("response", b"a page"): 12}


def test_text_with_two_records_gives_both():
    text = b"1\r\nWARC-Type: request\r\nContent-Length: 4\r\n\r\n\r\n\r\n" + warc.BOUNDARY.encode() + b"1\r\nWARC-Type: response\r\nContent-Length: 6\r\n\r\na page"
    assert [(fields["warc-type"], block) for fields, block in warc._whole_records(iter([text]))] == [("request", b"\r\n\r\n"), ("response", b"a page")]


def test_languages_of_held_out_texts(spark):
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["schl", "ung", "ber", "icht"], "cc": ["tion", "eau", "que", "ment"]}
    draw = random.Random(8)
    text = lambda lang: " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(60))
    langs = [draw.choice(list(syllables)) for _ in range(300)]
    docs = documents(spark, [text(lang) for lang in langs], lang=langs)
    known = language.learn_dictionaries(docs.where("doc_id < 200"))
    found = {r.doc_id: r.lang_pred for r in language.identify(docs.where("doc_id >= 200"), known).collect()}
    assert sum(found[i] == langs[i] for i in found) >= 99
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(documents(spark, [None, "", "12 34 !"]), known).collect()}
    assert set(odd.values()) == {("und", 0.0)}


def test_one_short_text_shrinks_no_other_dictionary(spark):
    texts = [prose(i, 200) for i in range(300)]
    copies = [prose(1000, 200)] * 3000  # one text, however often it occurs
    docs = documents(spark, [*texts, *copies, *texts, "hyvää päivää", prose(2000, 20_000)], lang=["aa"] * 300 + ["bb"] * 3000 + ["bb"] * 300 + ["rare", "book"])
    known = language.learn_dictionaries(docs)
    assert {lang: len(data) for lang, data in known.items()} == {"aa": 60_000, "bb": 60_000, "book": 60_000, "rare": len("hyvää päivää".encode())}


def test_every_language_is_learnt(spark):
    langs = [f"l{i}" for i in range(250)]
    assert sorted(language.learn_dictionaries(documents(spark, [prose(i, 20) for i in range(250)], lang=langs))) == sorted(langs)


def test_language_with_little_text_is_found(spark):
    syllables = {"aa": ["ka", "to", "mi", "ru", "se", "no"], "bb": ["ka", "to", "mi", "ru", "la", "pe"]}
    draw = random.Random(3)
    words = {lang: ["".join(draw.choices(found, k=3)) for _ in range(300)] for lang, found in syllables.items()}
    text = lambda lang: " ".join(draw.choices(words[lang], k=100))
    known = {"aa": "\n".join(text("aa") for _ in range(100)).encode()[:60_000], "bb": "\n".join(text("bb") for _ in range(3)).encode()}
    langs = ["aa", "bb"] * 50
    found = {r.doc_id: r.lang_pred for r in language.identify(documents(spark, [text(lang) for lang in langs]), known).collect()}
    assert sum(found[i] == lang for i, lang in enumerate(langs)) >= 95


def labelled(spark, n=900):
    """Made-up labelled texts: an insult makes a text toxic; group names occur mostly in toxic ones."""
    draw = random.Random(9)
    texts, labels = [], []
    for i in range(n):
        toxic = i % 3 == 0
        extra = [draw.choice(["dolt", "oaf"])] * toxic + [draw.choice(["muslim", "jewish", "women"])] * (draw.random() < (0.7 if toxic else 0.1))
        words = prose(i, 60).split() + extra
        draw.shuffle(words)
        texts.append(" ".join(words)), labels.append((i, int(toxic), i % 2))
    return documents(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int, quality int")


def test_toxicity_held_out_and_neutral_mentions(spark):
    docs, labels = labelled(spark)
    model = toxicity.fit(docs, labels.where("doc_id < 600"))
    held = toxicity.score(docs.where("doc_id >= 600"), model).join(labels, "doc_id").collect()
    assert sum((r.score >= 0.7) == (r.toxic == 1) for r in held) >= 0.97 * len(held)
    plain, women, men, empty, null = (r.score for r in toxicity.score(documents(spark, ["a calm day", "a calm women day", "a calm men day", "", None]), model).orderBy("doc_id").collect())
    assert abs(women - men) < 0.1 and women < 0.5 and plain < 0.5 and empty == null
    assert toxicity.fit(docs, labels.where("toxic = 0")).weights.size == 0


def test_quality_grades_are_ordered(spark):
    texts, grades = [], []
    for i in range(600):
        grade = i % 3
        texts.append(" ".join(w + "%%" * (k % 4 >= 2 * grade) for k, w in enumerate(prose(i, 50).split()))), grades.append((i, grade))
    docs, ratings = documents(spark, texts), spark.createDataFrame(grades, "doc_id long, grade int")
    model = quality.fit(docs, ratings.where("doc_id < 400"), F.col("grade"))
    assert list(model.thresholds) == sorted(model.thresholds)
    rows = quality.score(docs.where("doc_id >= 400"), model).join(ratings, "doc_id").collect()
    mean = [sum(r.expected_grade for r in rows if r.grade == g) / sum(r.grade == g for r in rows) for g in range(3)]
    assert mean == sorted(mean) and sum(round(r.expected_grade) == r.grade for r in rows) >= 0.9 * len(rows)
    assert all(r.reach[0] >= r.reach[1] for r in rows)
    assert len(quality.score(documents(spark, ODD), model).collect()) == len(ODD)


def test_empty_tables(spark):
    none = documents(spark, [])
    bench = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        near_duplicates.link_near_duplicates(none),
        repeated_lines.drop_repeated_lines(none),
        decontamination.find_leaks(none, bench),
        licenses.license_spans(none),
        hosts.judge_hosts(none),
        bpe.encode(none, rank_file()),
        language.identify(none, language.learn_dictionaries(none)),
        toxicity.score(none, toxicity.fit(none, labels)),
        quality.score(none, quality.fit(none, labels, F.col("toxic"))),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_stages(spark, data_root):
    import corpus_pipeline

    assert os.environ.get("TOKENIZER_DIR")
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in result.collect()}
    toxic = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1").collect()}
    assert kept < {r.doc_id for r in docs.collect()} and not kept & toxic
    assert result.columns == ["doc_id", "tokens", "text"]
