"""The corpus operators against plain Python on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from campusflow.llm import quality_rules
from campusflow.llm.embedding_dedup import group_similar_vectors
from campusflow.llm.jaccard_join import group_similar, keep_one_per_group
from campusflow.llm.mixing import mix_sources, repeat_by_mix, target_sizes
from campusflow.llm.packing import pack
from campusflow.llm.pii import find_personal_data, redact_personal_data
from campusflow.llm.quality_classifier import fit_rules, score_quality
from campusflow.llm.quality_rules import keep_good, rule_report
from campusflow.llm.sharding import assign_shards, permute_numbers
from campusflow.llm.substring_dedup import remove_repeated_passages
from campusflow.llm.warc import archive_pages, payload_digest
from corpus_pipeline import mix

# Extra columns share names with columns that the operators make themselves.
SCHEMA = "doc_id long, text string, source string, size long, chunk string, words int, label int, bucket int"
PROSE = "river stone lamp garden winter paper silver morning bread window horse cloud".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(PROSE) + str(rng.randrange(50)) for _ in range(words))


def changed(text: str, every: int) -> str:
    return " ".join("other" if i % every == every - 1 else w for i, w in enumerate(text.split()))


def corpus() -> list[tuple[int, str | None]]:
    passage, base = prose(1, 70), prose(2, 300)
    texts = [None, "", " \n\t", "one", "One  two", base, base, base.upper(), changed(base, 90), changed(base, 20)]
    texts += [f"{prose(3, 40)} {passage} {prose(4, 30)}", f"{passage}\n{prose(5, 60)}", passage, prose(6, 49)]
    texts += ["same words again and again " * 40, prose(7, 30_000), "é x \U0001f600 y\x0bz", "one"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", i, "x", 1, i % 2, 0) for i, t in corpus()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_repeated_passages_match_a_window_scan(docs):
    got, first = by_id(remove_repeated_passages(docs)), {}
    for doc_id, text in corpus():
        words = words_of(text)
        gone = set()
        for i in range(len(words) - 49):
            if first.setdefault(tuple(words[i : i + 50]), doc_id) < doc_id:
                gone.update(range(i, i + 50))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        assert (got[doc_id]["text"], got[doc_id]["n_removed"]) == (kept, len(gone)), doc_id


def groups_by_all_pairs(texts: list[tuple[int, str | None]], words: int, percent: int) -> dict[int, tuple[int, int]]:
    """doc_id -> (n-grams, smallest id reachable over links), by comparing every pair."""
    sets = {}
    for doc_id, text in texts:
        w = [x.lower() for x in words_of(text)]
        sets[doc_id] = {tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    links = [
        (a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    group, before = {i: i for i in sets}, None
    while group != before:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_similar_documents_match_all_pairs(docs, words, percent):
    got = by_id(group_similar(docs, words, percent))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == groups_by_all_pairs(corpus(), words, percent)


def test_many_variants_of_one_text_match_all_pairs(spark):
    rng = random.Random(5)
    versions = [prose(8, 150).split()]
    for _ in range(250):
        # Some change the first text, some another version, by one to nine words.
        version = list(versions[0] if rng.random() < 0.7 else rng.choice(versions))
        for place in rng.sample(range(150), rng.randrange(1, 10)):
            version[place] = f"new{rng.randrange(10_000)}"
        versions.append(version)
    texts = [(i, " ".join(v)) for i, v in enumerate(rng.sample(versions, len(versions)))]
    got = by_id(group_similar(spark.createDataFrame(texts, "doc_id long, text string"), 4, 85))
    expected = groups_by_all_pairs(texts, 4, 85)
    assert len({group for _, group in expected.values()}) > 20
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == expected


def test_one_document_stays_per_group(docs):
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert 5 in ids and not ids & {6, 7, 8}


def test_copies_are_told_apart_by_row(spark):
    first, second, third, fourth = (prose(seed, 60) for seed in range(20, 24))
    rows = [(1, first), (2, first), (2, second), (3, third), (3, third), (4, third), (None, fourth), (None, fourth), (None, second)]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    expected = [(1, first), (2, second), (3, third), (None, fourth)]
    assert Counter(map(tuple, kept.collect())) == Counter(expected)


def test_columns_with_clashing_names_keep_their_values(spark):
    rows = [(i // 2, prose(i, 30), "a", i + 5, i + 6, i + 7, i + 8) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _row int, _time int, _own int, _PLAN int")
    assert sorted(map(tuple, keep_one_per_group(docs).collect())) == sorted(rows)
    mixed = repeat_by_mix(docs)
    assert mixed.columns == docs.columns and set(map(tuple, mixed.collect())) <= set(rows)


def test_rule_statistics_match_plain_counts(docs):
    got = by_id(rule_report(docs))
    for doc_id, text in corpus():
        words, r = re.findall(r"[^\x20\x09-\x0D]+", text or ""), got[doc_id]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert r["base_failed"] == (len(words) < 10 or 5 * len(repeated) > len(words))
    kept = {r["doc_id"] for r in keep_good(docs).collect()}
    assert kept == {i for i, r in got.items() if r["kept"]} and 5 in kept


def test_short_prose_with_personal_data_is_kept(spark):
    # Every address, number and token here is made up for the test.
    token = 'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"'
    prose_texts = [
        f"Please pay with 4111111111111111 and then send {token} to me.",
        "From 10.0.0.255 or +1 (555) 010-0199 he paid 4111 1111 1111 1111 at the old inn.",
        f"Order 1234567890123456 and 6543210987654321 went to {token} on the way.",
    ]
    junk = ["12 34 56 78 90 " * 3 + "sum", "4111111111111111 " * 12, "=== --- 1.5 ::: " * 4 + token, "-" * 40 + " a1 b2 .. .. 3 4 5 6 7"]
    rows = list(enumerate([*prose_texts, *junk]))
    got = by_id(rule_report(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[i]["rejected_by"] for i, _ in rows if i < 3] == [None] * 3
    assert all(got[i]["rejected_by"] for i, _ in rows if i >= 3)
    kept = keep_good(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"] for r in kept.collect()} == {0, 1, 2}


def test_the_reported_rule_does_not_depend_on_timings(spark, monkeypatch):
    texts = spark.createDataFrame([(1, "OH NO! STOP! NOW! YES! NO! GO! UP! OH! SO! AH! MY!")], "doc_id long, text string")
    for order in (quality_rules.RULES, quality_rules.RULES[::-1]):
        monkeypatch.setattr(quality_rules, "cascade_order", lambda *_, order=order: order)
        assert rule_report(texts).first()["rejected_by"] == "exclamations"


def test_duplicate_lines_and_symbols(spark):
    text = "a b\n\n\nc # d\na b\n  \na b\n| $"
    row = rule_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["n_dup_lines"], row["n_symbols"]) == (2, 3)


def test_personal_data_spans(spark):
    # Every address, number and token here is made up for the test.
    secret = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"
    texts = [
        "😀 write to a.b@mail.example.org_c@x.y, from 10.0.0.255 or 10.0.0.256",
        "pay 4111 1111 1111 1111 not 4111 1111 1111 1112 call +1 (555) 010-0199 now",
        f'token = "{secret}" and 1234567890123456 words',
        None,
        "",
        "1.2.3.4.5.6.7.8 +1+22 333 4444 @ a@b " + "7" * 5000,
    ] + [f'then token = "{secret[i:]}{secret[:i]}" stood here' for i in range(1, 9)]
    texts += [f"plain number 12345678901234{i} in prose" for i in range(10, 40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(find_personal_data(docs))
    spans = {i: r["spans"].split(",") if r["spans"] else [] for i, r in got.items()}
    pieces = {i: [texts[i][int(s.split(":")[1]) : int(s.split(":")[2])] for s in spans[i]] for i in spans}
    assert pieces[0] == ["a.b@mail.example.org", "_c@x.y", "10.0.0.255"]
    assert pieces[1] == ["4111 1111 1111 1111", "+1 (555) 010-0199"]
    assert pieces[2] == [secret]
    assert pieces[5] == ["1.2.3.4", "5.6.7.8", "+22 333 4444"]
    assert pieces[3] == pieces[4] == pieces[20] == []
    clean = by_id(redact_personal_data(docs))
    assert clean[1]["text"] == "pay <CARD> not 4111 1111 1111 1112 call <PHONE> now"
    assert clean[2]["text"] == 'token = "<SECRET>" and 1234567890123456 words' and clean[3]["text"] is None


def test_redaction_leaves_no_part_of_overlapping_data(spark):
    # Every address, number and token here is made up for the test.
    secret = "abcdef0a1b2c4111111111111111c3d4e5f6a7b8"
    many = " ".join(f"é{i} me{i}@mail.example" for i in range(1300))
    texts = [
        f'token = "{secret}" and more',
        f'token = "{secret}" or +1 (555) 010-0199',
        "\U0001f600 pay 4111 1111 1111 1111 to a@b.example now",
        many,
        "",
        None,
    ] + [f'then token = "{secret[i:]}{secret[:i]}" stood here' for i in range(1, 9)]
    texts += [f"plain number 12345678901234{i} in prose" for i in range(10, 40)]
    clean = by_id(redact_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert clean[0]["text"] == 'token = "<SECRET>" and more'
    assert clean[1]["text"] == 'token = "<SECRET>" or <PHONE>'
    assert clean[2]["text"] == "\U0001f600 pay <CARD> to <EMAIL> now"
    assert clean[3]["text"] == " ".join(f"é{i} <EMAIL>" for i in range(1300))
    assert clean[4]["text"] == "" and clean[5]["text"] is None
    assert all(clean[i]["text"] == 'then token = "<SECRET>" stood here' for i in range(6, 14))


def test_packing_covers_every_token_once(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(docs).collect():
        pieces[r["doc_id"]].append((r["start"], r["length"], r["ids_crc32"], r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text in corpus():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for start, length, crc, total in sorted(pieces[doc_id]):
            assert (start, crc, total) == (at, zlib.crc32(ids[start : start + length].tobytes()), len(ids))
            at += length
        assert at == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048 and (end & (end - 1) == 0 or 2048 - end <= 16)


def test_mix_comes_near_its_targets(spark):
    assert target_sizes([("a", 100), ("b", 100), (None, 100)]) == {"a": 200.0, "b": 500 / 3, None: 250 / 3}
    rows = [(i, "w " * (1 + i % 7), ("a", "b", None)[i % 3]) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (9999, None, "b")], "doc_id long, text string, source string")
    mixed = mix_sources(docs)
    sums = mixed.groupBy("source_size", "target").agg({"taken": "sum"}).collect()
    assert all(abs(r["sum(taken)"] - r["target"]) <= 7 for r in sums)
    assert mixed.where("taken > 2 * size").isEmpty() and sorted(mixed.collect()) == sorted(mix_sources(docs).collect())


def test_mix_repeats_each_row_by_its_own_count(spark):
    rows = [(i, f"word {i}", ("a", "b", None)[i % 3]) for i in range(300)]
    rows += [(None, f"no id {i}", "a") for i in range(3)] + [(7, f"same id {i}", "b") for i in range(3)] + [(999, " ", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = {(r["doc_id"], r["size"]): r["taken"] // r["size"] for r in mix_sources(docs).where("size > 0").collect()}
    expected = Counter({row: taken[row[0], len(row[1].split())] for row in rows if row[1].strip()})
    assert taken[None, 3] == 2
    assert Counter(map(tuple, mix(spark, docs, "").collect())) == +expected


def test_shards_are_even_and_without_gaps(docs):
    rows = assign_shards(docs, 4).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert by_id(assign_shards(docs, 4))[3]["text_crc32"] == zlib.crc32(b"one")
    assert all(sorted(permute_numbers(np.arange(n), n)) == list(range(n)) for n in (1, 2, 5, 1000))


def test_archived_pages_come_back(spark):
    html = ["<p>a</p>", None, "", "<p>a</p>", "é" * 9, "<p>a</p>", "x\r\n\r\nWARC/1.1\r\n"]
    pages = [(i, None if i == 2 else f"http://x.example/{i}\r\nB: c", h) for i, h in enumerate(html)]
    got = by_id(archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")), "page_id")
    holder = {(h or ""): i for i, h in enumerate(html)}
    for i, h in enumerate(html):
        payload, keeps = (h or "").encode(), holder[h or ""]
        assert tuple(got[i]) == (
            i, len(payload), payload_digest(payload), "response" if keeps == i else "revisit", None if keeps == i else keeps
        )


def test_quality_scores_hold_out(spark):
    rows = [(i, prose(i, 60) if i % 3 else "## $$ " * 30 + prose(i, 9), int(i % 3 > 0)) for i in range(240)]
    docs = spark.createDataFrame([*rows, (998, None, None), (999, "", None)], "doc_id long, text string, label int")
    model = fit_rules(docs, docs.where("doc_id % 2 = 0"))
    scores = {i: r["score"] for i, r in by_id(score_quality(docs, model)).items()}
    assert all((scores[i] > 0.5) == bool(label) for i, _, label in rows)
    assert 0 <= scores[998] == scores[999] <= 1


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((6, 16))
    vectors = [(centres[i % 6] + 0.15 * rng.standard_normal(16)).tolist() for i in range(120)]
    vectors += [vectors[0]] * 5 + [[2 * x for x in vectors[1]], None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    unit = np.array(vectors[:126]) / np.linalg.norm(vectors[:126], axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    group = list(range(len(vectors)))
    for _ in range(20):
        for a, b in zip(*np.nonzero(linked)):
            group[a] = group[b] = min(group[a], group[b])
    got = by_id(group_similar_vectors(df), "vec_id")
    assert [got[i]["n_links"] for i in range(len(vectors))] == [*linked.sum(axis=1), *[0] * 5]
    assert [got[i]["component_id"] for i in range(len(vectors))] == group


@pytest.mark.parametrize(
    "job",
    [remove_repeated_passages, group_similar, rule_report, keep_good, find_personal_data, pack, mix_sources,
     lambda d: assign_shards(d, 3)],
)
def test_empty_tables_give_empty_results(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_empty_pages_and_vectors(spark):
    assert archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()
    assert group_similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()
