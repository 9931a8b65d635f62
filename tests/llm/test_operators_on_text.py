"""Corpus operators against brute-force versions, on small made-up texts with odd rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import (exact_dedup, language_id, line_dedup, mixing, near_dedup, packing, quality_rules, secret_scan,
                            substring_dedup, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, doc string, n string"


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def prose(rng: random.Random, n: int, letters: str = "aeinrst") -> str:
    words = ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]
    return "".join(w + rng.choice(["  ", "\n"] if rng.random() < 0.1 else [" "]) for w in words)


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Invented documents: copies, near copies, shared passages, repetition and odd rows."""
    rng = random.Random(5)
    texts = [prose(rng, rng.choice([3, 40, 150, 400])) for _ in range(60)]
    long = texts[3] * 3 + prose(rng, 900)
    texts += [long, long.upper(), texts[7], texts[7].swapcase(), "x y " * 700, "É" * 500, "é" * 500, "", " \n\t", None, None, "one", "One"]
    for k in range(12):  # near copies that drift away from each other
        words = long.split(" ")
        for _ in range(3 * k):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    passage = prose(rng, 120)
    texts += [prose(rng, 30) + "\n" + passage + "\n" + prose(rng, 30) for _ in range(8)]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", None]), None, "x", "y", "z") for i, t in enumerate(texts)]
    return rows + [(None, None, None, None, None, None, None, None), (None, long, "en", "a", 1, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect() if r["doc_id"] is not None}


def test_exact_duplicates(docs, corpus, empty):
    groups = collections.defaultdict(list)
    for i, text, *_ in corpus:
        groups[ascii_lower(text or "")].append(i)
    found = exact_dedup.mark_exact_duplicates(docs, capacity=4).collect()
    assert len(found) == len(corpus)
    for i, text, *_ in corpus:
        if i is None:
            continue
        body = ascii_lower(text or "")
        keep = max(x for x in groups[body] if x is not None)
        row = next(r for r in found if r["doc_id"] == i)
        assert tuple(row) == (i, keep, len(groups[body]), i == keep, hashlib.sha256(body.encode()).hexdigest())
    assert exact_dedup.mark_exact_duplicates(empty).count() == 0


def test_directory_splits_only_overfull_buckets(spark):
    rows = spark.range(4000).select(F.xxhash64("id").alias("key"))
    found = exact_dedup.directory(rows, capacity=100)
    sizes = (rows.join(found, exact_dedup._slot("key") == F.col("slot")).groupBy("bucket", "bits").count().collect())
    assert sum(r["count"] for r in sizes) == 4000
    assert max(r["count"] for r in sizes) <= 100 and 5 <= max(r["bits"] for r in sizes) <= 8


def test_quality_counts(docs, corpus, empty):
    found = by_id(quality_rules.with_counts(docs.select("doc_id", "text", "lang", "source")))
    for i, text, *_ in corpus:
        if i is None:
            continue
        words = WORD.findall(text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(found[i][c] for c in quality_rules.COUNTS) == expected
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < len(corpus)
    assert quality_rules.keep_good_documents(empty).count() == 0


def test_quality_limits_adapt_to_the_source(spark):
    # Source "code" is full of symbols, source "news" has none: the same text passes only in one.
    def row(i, source, symbols):
        return i, " ".join(f"word{i}x{k}" + "#" * (k < symbols) for k in range(100)), "en", source
    rows = [row(i, "news", 0) for i in range(300)] + [row(1000 + i, "code", 60 + i % 20) for i in range(300)]
    rows += [row(5000, "news", 65), row(5001, "code", 65)]
    kept = {r[0] for r in quality_rules.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert 5000 not in kept and len(kept) == 601


def test_quality_limits_of_small_sources(spark):
    # A small source has its own usual share of symbols, 7%, in a language that has none elsewhere.
    def row(i, source, marks):
        return i, " ".join(f"word{i:04}x{k:02}"[:10] + str(k) + marks * (k < 90) for k in range(100)), "en", source
    rows = [row(i, "news", "") for i in range(600)] + [row(1000 + i, "code", "#") for i in range(150)]
    rows += [row(2000 + i, "tiny", "#") for i in range(3)] + [row(5000, "code", "#####")]
    kept = {r[0] for r in quality_rules.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert kept == {r[0] for r in rows} - {5000}


def test_line_dedup(docs, corpus, empty):
    least = 20
    lines, texts = [], {}  # (text, line, content, words) of every line with a word, in order
    for i, text, *_ in sorted({r[:2] for r in corpus}, key=lambda r: (r[0] is not None, r[0] or 0)):
        texts[i, text] = (text or "").split("\n")
        lines += [((i, text), k, x.strip(" \t\n\x0b\x0c\r"), len(WORD.findall(x))) for k, x in enumerate(texts[i, text]) if WORD.search(x)]
    places, gone = collections.defaultdict(list), set()
    for b, line in enumerate(lines):
        for a in places[line[2]]:  # the longest run from here that also starts at ``a``
            n = 0
            while b + n < len(lines) and lines[b + n][0] == line[0] and lines[a + n][0] == lines[a][0] and lines[a + n][2] == lines[b + n][2]:
                n += 1
            if sum(x[3] for x in lines[b:b + n]) >= least:
                gone |= {x[:2] for x in lines[b:b + n]}
        places[line[2]].append(b)
    expected = {i: None if text is None else "\n".join(x for k, x in enumerate(own) if ((i, text), k) not in gone)
                for (i, text), own in texts.items()}
    result = line_dedup.drop_repeated_lines(docs, least)
    assert result.columns == [*docs.columns, "n_lines", "n_removed", "n_runs"]
    found = by_id(result)
    assert {i: r["text"] for i, r in found.items()} == {i: t for i, t in expected.items() if i is not None}
    assert any(r["n_removed"] for r in found.values())
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_line_dedup_deletes_runs_to_their_last_line(spark):
    words = [f"word{k}" for k in range(60)]
    run = "\n".join([" ".join(words[:25]), " ".join(words[25:50]), "three short words", "and four short words"])
    rows = [(1, run), (2, "before\n" + run + "\nafter"), (3, run), (4, "and four short words")]
    found = by_id(line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r["text"] for i, r in found.items()} == {1: run, 2: "before\nafter", 3: "", 4: "and four short words"}


@pytest.mark.parametrize("task_rows", [2000, 5])
def test_near_duplicates(docs, corpus, empty, task_rows):
    sets = {}
    for i, text, *_ in corpus:
        words = WORD.findall(ascii_lower(text or ""))
        if i is not None:
            sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = {k: low if v == high else v for k, v in component.items()}
    found = near_dedup.mark_near_duplicates(docs, task_rows=task_rows).collect()
    assert len(found) == len(corpus)
    assert {tuple(r) for r in found if r["doc_id"] is not None} == {(i, len(s), component[i], component[i] == i) for i, s in sets.items()}
    assert len(set(component.values())) < len(component) - 8
    assert all(r["component_id"] is None and r["kept"] for r in found if r["doc_id"] is None)
    assert near_dedup.keep_one_of_each(empty).count() == 0


@pytest.mark.parametrize("shard", [4000, 2])
def test_repeated_strings(docs, corpus, empty, shard, monkeypatch):
    n = substring_dedup.LENGTH
    bodies = [(i, (t or "").encode()) for i, t, *_ in corpus]
    seen = collections.Counter(b[p:p + n] for _, b in bodies for p in range(len(b) - n + 1))
    spans = substring_dedup.repeated_spans
    monkeypatch.setattr(substring_dedup, "repeated_spans", lambda d: spans(d, shard))
    found = by_id(substring_dedup.remove_repeated_strings(docs))
    for i, body in bodies:
        if i is None:
            continue
        gone = np.zeros(len(body), bool)
        for p in range(len(body) - n + 1):
            if seen[body[p:p + n]] > 1:
                gone[p:p + n] = True
        assert bytes(found[i]["kept"]) == bytes(np.frombuffer(body, np.uint8)[~gone])
        assert sum(s["end"] - s["start"] for s in found[i]["spans"]) == gone.sum()
    assert substring_dedup.remove_repeated_strings(empty).count() == 0


def test_suffix_ranks():
    rng = np.random.default_rng(1)
    data = rng.integers(97, 99, 600).astype(np.uint8)
    ends = np.where(np.arange(600) < 350, 350, 600)
    rank = substring_dedup.sort_suffixes(data, ends, 20)
    prefix = [bytes(data[i:min(i + 20, ends[i])]) for i in range(600)]
    inner = [i for i in range(600) if i + 20 <= ends[i]]
    order = sorted(inner, key=lambda i: rank[i])
    assert [prefix[i] for i in order] == sorted(prefix[i] for i in inner)
    assert len({rank[i] for i in inner}) == len({prefix[i] for i in inner})


def test_language_spans(spark, empty):
    rng = random.Random(2)
    letters = {"xa": "aeioklm", "xb": "uyzbrgt", "xc": "жшыилдт"}  # invented languages
    rows = [(i, prose(rng, 80, letters[lang]), lang) for i, lang in enumerate(list(letters) * 40)]
    model = language_id.train(spark.createDataFrame(rows + [(999, "null language", None)], "doc_id long, text string, lang string"))
    first, second = prose(rng, 30, letters["xa"]), prose(rng, 50, letters["xb"])
    odd = [(1, first + second), (2, None), (3, "123 !?"), (4, prose(rng, 4000, letters["xc"])), (None, first), (6, "中文")]
    found = language_id.identify(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    mixed = next(r for r in found if r["doc_id"] == 1)
    assert [s["lang"] for s in mixed["spans"]] == ["xa", "xb"] and mixed["lang_pred"] == "xb" and 0.5 < mixed["score"] < 1
    assert abs(mixed["spans"][1]["start"] - len(first)) < 12
    labels = {r["doc_id"]: r["lang_pred"] for r in found}
    assert (labels[2], labels[3], labels[4], labels[None]) == ("und", "und", "xc", "xa") and labels[6] in letters
    nothing = language_id.train(empty)
    assert {r["lang_pred"] for r in language_id.identify(spark.createDataFrame(odd, "doc_id long, text string"), nothing).collect()} == {"und"}


def test_rare_languages_are_learned_from_all_their_rows(spark):
    rng = random.Random(7)
    letters = {"xa": "aeioklm", "xb": "uyzbrgt", "xc": "cdfhjnp", "xd": "qsvwxyz"}  # invented languages
    rows = [(prose(rng, 20, letters[lang]), lang) for lang in ["xa"] * 4000 + ["xb", "xc", "xd"] * 10]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), most_rows=100)
    assert model.langs == sorted(letters)
    texts = [(lang, prose(rng, 40, own)) for lang, own in letters.items()]
    found = language_id.identify(spark.createDataFrame(texts, "doc_id string, text string"), model).collect()
    assert all(r["lang_pred"] == r["doc_id"] for r in found)


def test_viterbi_matches_all_paths():
    import itertools
    rng = np.random.default_rng(3)
    scores, first = rng.normal(0, 3, (12, 3)), np.array([0, 5, 5, 12])
    path = language_id.viterbi(scores, first, 2.0)
    for a, b in zip(first, first[1:]):
        value = lambda p: sum(scores[a + t, k] for t, k in enumerate(p)) - 2.0 * sum(x != y for x, y in zip(p, p[1:]))
        assert b == a or np.isclose(value(path[a:b]), max(map(value, itertools.product(range(3), repeat=b - a))))


def test_search_is_only_left_out_where_it_changes_nothing():
    rng = np.random.default_rng(5)
    for languages in (1, 3, 300):
        counts = rng.integers(0, 30, 400)
        first = np.concatenate([[0], np.cumsum(counts)])
        usual = np.repeat(rng.integers(0, languages, len(counts)), counts)
        scores = rng.normal(0, 1, (first[-1], languages)).astype(np.float32)
        scores[np.arange(len(scores)), usual] += 3
        best = np.array([scores[a:b].sum(0).argmax() for a, b in zip(first, first[1:])])
        path = language_id.viterbi(scores, first, 4.0)
        assert path.max() == usual.max()
        same = language_id._constant(scores, first, best, 4.0)
        assert same.any()
        for i in np.flatnonzero(same):
            assert (path[first[i]:first[i + 1]] == best[i]).all()
    # Two other languages gain more together than either does alone.
    scores = np.array([[3, 0, 0]] * 5 + [[0, 3, 0], [0, 0, 3]] * 2 + [[3, 0, 0]] * 5, np.float32)
    scores[5:9] = [[0, 5, 4], [0, 5, 4], [0, 0, 8], [0, 0, 8]]
    assert not language_id._constant(scores, np.array([0, 14]), np.array([0]), 12.0)[0]


def test_secret_spans(spark):
    rng = random.Random(4)
    alphabet = secret_scan.ALPHABET[:62]
    made_up = lambda n: "".join(rng.choices(alphabet, k=n))  # not real credentials
    samples = [(made_up(24), True) for _ in range(200)] + [(w, False) for w in prose(rng, 3000).split() + ["get_user_name", "HttpRequestHandler"] * 50]
    model = secret_scan.train(spark.createDataFrame(samples, "token string, is_random boolean"))
    key = made_up(40)
    texts = [f'é Token: "{made_up(12)}" and token=short AKIA{"Q7" * 8} {"0f" * 20}', f"call {key} now", "anernesteranirnsetaretisnare", None, ""]
    found = {r["doc_id"]: r["spans"] for r in secret_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()}
    assert [s["kind"] for s in found[0]] == ["assign", "access", "hex"]
    assert texts[0][found[0][0]["start"]:].startswith("Token")
    assert [(s["kind"], texts[1][s["start"]:s["end"]]) for s in found[1]] == [("random", key)]
    assert found[2] == found[3] == found[4] == []


def test_severity_orders_grades(spark):
    rng = random.Random(6)
    def row(grade):  # invented insults
        words = prose(rng, 60).split() + rng.choices(["grobnik", "vurtzel", "mulchface"], k=grade * 4)
        rng.shuffle(words)
        return " ".join(words), grade
    model = toxicity.train(spark.createDataFrame([row(i % 3) for i in range(600)], "text string, grade int"))
    assert (np.diff(model.thresholds) > 0).all()
    tests = [row(i % 3) for i in range(150)] + [(None, 0), ("", 0)]
    found = by_id(toxicity.grade(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(tests)], "doc_id long, text string"), model))
    assert np.mean([found[i]["grade"] == g for i, (_, g) in enumerate(tests)]) > 0.9
    assert not found[150]["toxic"] and found[150]["severity"] == found[151]["severity"]


@pytest.mark.parametrize("weights", [[5, 3, 1.5, 0.5], [1, 1, 1], [n ** 0.7 for n in (1, 2, 40, 41, 300, 900)], [0, 1, 7]])
def test_mixing_stays_within_a_block(weights):
    blocks = [1700, 900, 800, 3, 60, 1][:len(weights)]
    table = mixing.Timetable(blocks, weights)
    schedule, done = list(table.schedule(0, sum(blocks))), [0] * len(blocks)
    for k, j, release, deadline, slot in schedule:
        assert release <= slot < deadline and done[k] == j
        done[k] += 1
        assert all(abs(n - x) < 1 for n, x in zip(done, table.shares(slot + 1)))
        if all(n < total for n, total in zip(done, blocks)):  # no source has run out
            assert all(abs(n - (slot + 1) * w / sum(weights)) < 1 for n, w in zip(done, weights))
    assert done == blocks
    for cut in range(0, sum(blocks), 37):  # cycles scheduled on their own continue each other
        assert list(table.schedule(cut, min(cut + 37, sum(blocks)))) == schedule[cut:cut + 37]


def test_mixing_keeps_every_document(docs, corpus, empty):
    mixed = mixing.mix(docs, {"a": 3}, block_chars=500, cycle=20, parts=4)
    rows = mixed.collect()
    assert sorted(str(r[:8]) for r in rows) == sorted(map(str, corpus))
    blocks = {(r["source"], r["block"], r["slot"]) for r in rows}
    assert len({b[:2] for b in blocks}) == len(blocks) == len({b[2] for b in blocks})
    assert all(r["release"] <= r["slot"] < r["deadline"] for r in rows)
    assert mixing.mix(empty).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_packing(docs, corpus, empty):
    from tokenizers import Tokenizer
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.tokenised_pieces(docs.select("doc_id", "text"), packing.rank_file(), with_ids=True)
    rows = packing.pack(pieces, group_pieces=50).collect()
    ids = collections.defaultdict(list)
    for r in sorted((r for r in rows if r["doc_id"] is not None), key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(ids[r["doc_id"]]) and r["length"] == len(r["ids"])
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        ids[r["doc_id"]] += r["ids"]
    assert ids == {i: own.encode(t or "", add_special_tokens=False).ids + [0] for i, t, *_ in corpus if i is not None}
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) <= 1.1 * sum(r["length"] for r in rows) / 2048 + 3
    assert packing.pack(packing.tokenised_pieces(empty.select("doc_id", "text"), packing.rank_file())).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_ids_equal_the_tokenizers_own():
    from tokenizers import Tokenizer
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = packing.TokenIds(packing.rank_file())
    for text in ["", " ", "it's  we'LL\n\n go ", "a\u00a0b \u3000c", "\x00 \U0001F600", "<|endoftext|>", "x\n <|endoftext|>  y",
                 "<|endoftext|><|endoftext|>a b<|endoftext|> ", "<|endoftext |>",
                 " " * 1_000_000 + "a", "a" + "\n" * 1_000_000, "x <|endoftext|>" + "\t " * 3000 + " y"]:
        assert np.frombuffer(ids(text), "<u4").tolist() == own.encode(text, add_special_tokens=False).ids, text[:60]


def test_best_fit_respects_every_limit():
    lengths = np.random.default_rng(8).integers(1, 77, 400)
    sequence, offset = packing.best_fit(lengths, (100, 5, 6000))
    for s in range(sequence.max() + 1):
        own = lengths[sequence == s]
        assert own.sum() <= 100 and len(own) <= 5 and (own ** 2).sum() <= 6000
        assert sorted(offset[sequence == s]) == [0, *np.cumsum(own[np.argsort(offset[sequence == s])])[:-1]]
