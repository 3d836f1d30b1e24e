"""The corpus operators against plain formulas, public libraries and exact round trips.

All texts here are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
import tokenizers

from panelspark.llm import (
    bpe, exact_dedup, fingerprints, jaccard_join, line_dedup, packing, personal_data, quality, sharding, toxicity,
)
from panelspark.llm.words import SPLIT_PATTERN
from tests.oracle import assert_same_rows

VOCABULARIES = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(VOCABULARIES, "byte_bpe_multi_50k.tiktoken")
ODD_ROWS = [
    (1, "The same text, twice."), (2, "the SAME text, twice."), (3, None), (4, ""), (5, " \n\t "), (6, "É é  x\n y "),
    (7, "word " * 30_000), (8, "a1@b.example or 4111 1111 1111 1111"), (9, "<|endoftext|> don't 12"), (10, "x" * 5_000),
]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, with a further column whose name the operators use themselves."""
    return spark.createDataFrame([(i, t, "kept") for i, t in ODD_ROWS], "doc_id long, text string, shard string")


def rows_by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def components(nodes, linked):
    """The smallest node that each node reaches, by plain union."""
    label = {n: n for n in nodes}
    for a, b in itertools.combinations(nodes, 2):
        if label[a] != label[b] and linked(a, b):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {n: new if c == old else c for n, c in label.items()}
    return label


def test_exact_duplicates_match_grouping(spark, sf001, monkeypatch):
    assert_same_rows(exact_dedup.document_duplicates(spark, sf001), exact_dedup.DOCUMENT_DUPLICATES_SQL, sf001)
    monkeypatch.setattr(exact_dedup, "SPLIT_ROWS", 2)  # now copies are dealt over several parts
    assert_same_rows(exact_dedup.document_duplicates(spark, sf001), exact_dedup.DOCUMENT_DUPLICATES_SQL, sf001)


def test_exact_duplicates_of_odd_texts(odd):
    found = rows_by_id(exact_dedup.exact_duplicates(odd))
    assert (found[1]["keep_id"], found[1]["kept"], found[2]["kept"]) == (2, False, True)
    assert found[3]["keep_id"] == 4 and found[4]["group_size"] == 2


def test_encoding_equals_the_library(odd):
    with open(RANKS, "rb") as file:
        ranks = bpe.parse_ranks(file.read())
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = rows_by_id(bpe.encode_documents(odd, RANKS))
    for doc_id, text in ODD_ROWS:
        assert found[doc_id]["ids"] == library.encode_ordinary(text or "")
        assert bytes(found[doc_id]["decoded"]) == (text or "").encode()


def test_packing_places_every_id_once_without_padding(odd):
    library = tokenizers.Tokenizer.from_file(os.path.join(VOCABULARIES, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    pieces = packing.pack_documents(odd, os.path.join(VOCABULARIES, "byte_bpe_50k.tiktoken")).collect()
    for doc_id, text in ODD_ROWS:
        own = sorted((p["start"], bytes(p["ids"])) for p in pieces if p["doc_id"] == doc_id)
        ids = np.frombuffer(b"".join(part for _, part in own), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [0]
    by_sequence = itertools.groupby(sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])), lambda p: p["sequence_id"])
    for _, members in by_sequence:
        offset = 0
        for piece in members:
            assert piece["offset"] == offset
            offset += piece["length"]
        assert offset <= 1024 and offset & (offset - 1) == 0


def test_sharding_keeps_records_and_only_moves_to_a_new_shard(odd):
    found = sharding.shuffle_into_shards(odd, 3).collect()
    assert sorted(r["record"]["doc_id"] for r in found) == [i for i, _ in ODD_ROWS]
    assert {r["record"]["shard"] for r in found} == {"kept"}
    for shard in range(3):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    grown = {r["record"]["doc_id"]: r["shard"] for r in sharding.shuffle_into_shards(odd, 4).collect()}
    assert all(grown[r["record"]["doc_id"]] in (r["shard"], 3) for r in found)


def test_sharding_shuffles_texts_only_once(spark, odd):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for a table of many buckets
    try:
        plan = sharding.shuffle_into_shards(odd, 3)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_personal_data_by_form_equals_plain_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def passes(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return [True, all(int(p) <= 255 for p in text.split(".")) if kind == 1 else True,
                13 <= len(digits) <= 19 and personal_data.passes_luhn(digits), 9 <= len(digits) <= 15][kind]

    draw = random.Random(3)
    parts = ["a", "@", ".", "1", "25", "4111111111111111", "+", "-", " ", "é", "(", "b.c", "192.168.0.1", "+1 (499) 555-6503"]
    for _ in range(5_000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        plain = [(k, *m.span()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if passes(k, m.group())]
        assert personal_data.spans_by_form(text) == plain


def test_sure_contexts_find_numbers_of_unknown_form(spark):
    texts = [f"please call me at +1 (499) 555-65{i:02d} today" for i in range(30)]
    texts += ["please call me at 499-555-7001 today", "order 499-555-7002 shipped", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rows_by_id(personal_data.find_personal_data(docs))
    assert [tuple(s) for s in found[30]["spans"]] == [(3, 18, 30)] and not found[30]["by_form"]
    assert found[31]["spans"] == [] == found[32]["spans"]
    hidden = rows_by_id(personal_data.redact(docs))
    assert hidden[0]["text"] == "please call me at <PHONE> today" == hidden[30]["text"] and hidden[32]["text"] is None


def test_sure_contexts_find_numbers_with_blanks(spark):
    """Made-up phone and card numbers in groups, next to other numbers."""
    numbers = ["(499) 555-7001", "499 555 7001", "(499) 555 7001", "499-555-7001", "4111 1111 1111 1112", "20 7946 0958"]
    texts = [f"please call me at +1 (499) 555-65{i:02d} today" for i in range(90)]
    texts += [f"please call me at {number} today" for number in numbers]
    texts += ["please call me at (499) 555-7003 24 hours", "in room 12 of 2019 (499) 555-7004", "please call me at 12 30 today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hidden = rows_by_id(personal_data.redact(docs))
    assert [hidden[90 + i]["text"] for i in range(len(numbers))] == ["please call me at <PHONE> today"] * len(numbers)
    assert [hidden[i]["text"] for i in (96, 97, 98)] == ["please call me at <PHONE> 24 hours", *texts[97:]]


def test_a_number_in_many_contexts_makes_them_surer(spark):
    """One unseen number in 30 contexts is so sure that its score rounds to 1."""
    mentions = []
    for i in range(30):
        values = [(3, f"seed {i} {j}") for j in range(9)] + [(-1, "everywhere"), (-1, f"only here {i}")]
        mentions += [(len(mentions) + j, kind, 0, 9, value, [f"context {i} _"]) for j, (kind, value) in enumerate(values)]
    rows = spark.createDataFrame(mentions, "doc_id long, kind int, start int, end int, value string, patterns array<string>")
    assert personal_data.discover(rows).where("kind = 3").count() == 60


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    draw, texts = random.Random(4), [None, "", "one", "ONE", "one two"]
    for _ in range(25):
        words = [draw.choice("abcdefgh") + str(draw.randint(0, 300)) for _ in range(draw.choice((2, 5, 9, 20, 90, 300)))]
        for _ in range(12):
            copy = list(words)
            for _ in range(draw.randint(0, max(1, len(words) // 14))):
                copy[draw.randrange(len(copy))] = draw.choice("xyz")
            texts.append(" ".join(copy[draw.choice((0, 0, 1)):]))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    plain = components(range(len(texts)), lambda a, b: 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(jaccard_join, "BLOCK", 5)  # so that large groups are compared in blocks
    found = rows_by_id(jaccard_join.near_duplicates(docs, 4, 85, 100))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {
        i: (len(s), plain[i]) for i, s in enumerate(sets)
    }


def within_one_edit(a, b):
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and (a[same:] == b[same + 1 :] or len(a) == len(b) and a[same + 1 :] == b[same + 1 :])


def test_repeated_lines_equal_brute_force(spark):
    draw = random.Random(2)
    pool = ["".join(draw.choices("ab c", k=draw.randint(0, 9))) for _ in range(150)] + [f"a long line, number {i}" for i in range(30)]
    texts = ["\n".join(draw.sample(pool, 5)) for _ in range(80)] + [None, ""]
    found = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    lines = {r["line_id"]: texts[r["doc_id"]].split("\n")[r["line_no"]] for r in found}
    plain = components(sorted(lines), lambda a, b: within_one_edit(lines[a], lines[b]))
    assert all(r["class_id"] == plain[r["line_id"]] for r in found)
    assert sum(r["kept"] for r in found) == len(set(plain.values()))


def test_many_lines_of_one_template_equal_brute_force(spark):
    """More lines meet at a quarter than it has characters, so they are looked up without pairing all."""
    draw = random.Random(4)
    codes = ["".join(draw.choices("xyz", k=draw.randint(3, 5))) for _ in range(150)]
    texts = [f"the same beginning {code} and the same end" for code in codes]
    found = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    lines = {r["line_id"]: texts[r["doc_id"]] for r in found}
    plain = components(sorted(lines), lambda a, b: within_one_edit(lines[a], lines[b]))
    assert len(set(plain.values())) < len(lines)
    assert all(r["class_id"] == plain[r["line_id"]] for r in found)


def test_fingerprints_follow_the_shared_part(odd, spark, sf001):
    found = rows_by_id(fingerprints.compare_with_next(odd))
    assert found[3]["fingerprint"] == found[4]["fingerprint"] and found[3]["near_next"] == 1
    assert found[10]["edited"] == "x" * 3_750 + ODD_ROWS[0][1]
    rows = [r for r in fingerprints.document_fingerprints(spark, sf001).collect() if r["n_chars"] > 500]
    assert 0.5 < np.mean([r["near_edited"] for r in rows]) < 0.7 and np.mean([r["near_next"] for r in rows]) < 0.05


def test_fingerprints_place_a_short_passage_in_long_texts(spark):
    draw = random.Random(6)
    one, other, passage = ([f"w{draw.randrange(10**6)}" for _ in range(n)] for n in (20_000, 9_000, 50))
    texts = ["\n" + " ".join(one[:7_000] + passage + one[7_000:]), " ".join(other[:400] + passage + other[400:])]
    found = rows_by_id(fingerprints.compare_with_next(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    first, second = ({a["hash"]: a["position"] for a in found[i]["fingerprint"]} for i in (0, 1))
    shared = first.keys() & second.keys()
    assert len(shared) > 10 and {(first[h] - 7_000, second[h] - 400) for h in shared} <= {(i, i) for i in range(47)}
    assert found[0]["near_next"] == len(shared) / len(first.keys() | second.keys())


@pytest.mark.parametrize("job, label, least", [(quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.9)])
def test_classifiers_hold_on_rows_they_never_saw(spark, sf001, job, label, least):
    labels = rows_by_id(spark.read.parquet(f"{sf001}/labels.parquet"))
    held = [r for r in job(spark, sf001).collect() if r["held_out"] and r["doc_id"] in labels]
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1 and 0 <= r["score"] <= 1 for r in held)
    assert np.mean([r["predicted"] == labels[r["doc_id"]][label] for r in held]) > least


def test_features_are_counted_over_all_texts_and_copies_once(spark):
    """Made-up words: the rare one is in few toxic texts, the copied one in many copies of a single text."""
    texts = [f"vile{'' if i % 100 else ' seldom'} text number n{i}" for i in range(600)] + ["vile copied text"] * 300
    texts += [f"kind words number n{i}" for i in range(2_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 900)) for i in range(len(texts))], "doc_id long, toxic int")
    features = set(toxicity.fit_toxicity_model(docs, labels, toxic_rows=50, unlabelled_rows=50).features)
    assert zlib.crc32(b"vile.") in features and zlib.crc32(b"seldom.") in features
    assert zlib.crc32(b"copied.") not in features


def test_empty_tables_give_empty_results(odd, spark):
    none = odd.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        exact_dedup.exact_duplicates(none), bpe.encode_documents(none, RANKS), packing.pack_documents(none, RANKS),
        sharding.shuffle_into_shards(none), personal_data.find_personal_data(none), jaccard_join.near_duplicates(none),
        line_dedup.repeated_lines(none), fingerprints.compare_with_next(none), quality.score_quality(none, labels),
        toxicity.score_toxicity(none, labels),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_redaction_keeps_one_row_for_each_whatever_the_ids(spark):
    texts = ["Write to a@b.example now", "Write to a@b.example now", "A text that has no mail address at all", None]
    ids = [1, 1, 1, None]
    table = spark.createDataFrame([(*row, "kept") for row in zip(ids, texts)], "doc_id long, text string, _id string")
    found = sorted(map(tuple, personal_data.redact(table).collect()), key=str)
    wanted = ["Write to <EMAIL> now", "Write to <EMAIL> now", texts[2], None]
    assert found == sorted(((i, t, "kept") for i, t in zip(ids, wanted)), key=str)
