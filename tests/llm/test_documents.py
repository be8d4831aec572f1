"""Document operators against plain Python answers. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from zonelake.llm import components, mixing, near_duplicates, packing, quality, sharding, toxicity
from zonelake.llm.components import star_links
from zonelake.llm.words import word_count

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    base = [" ".join(prose(i, 80 + 7 * i)) for i in range(12)]
    edited = base[3].split()
    edited[40] = "changed"
    shared = " ".join(prose(99, 60))
    texts = [*base, base[3], base[3].upper(), " ".join(edited), f"{base[5]} {shared}", f"{shared}\n{base[6]}",
             None, "", " \t\n", "one two", "One two", "é ü\u00a0x", "line\n" * 50, " ".join(prose(70, 20_000)), "w " * 90,
             "one<|endoftext|> two <|endoftext|>"]
    return [(i, t, None if i % 5 == 4 else f"s{i % 3}", "en") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def near_copies_by_all_pairs(texts: dict) -> dict:
    """(set size, smallest member of the group, kept) of every text, each pair compared."""
    sets = {}
    for i, text in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= 75 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_match_all_pairs(docs, rows):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == near_copies_by_all_pairs({i: text for i, text, *_ in rows})


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 7])
def test_near_duplicates_link_pairs_among_many_versions_of_one_text(spark, monkeypatch, block):
    # 100 pairs of close versions; versions of different pairs are just too far apart.
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng, base, texts = random.Random(3), prose(500, 300), {}
    for pair in range(100):
        common = {k: f"p{pair}x{k}" for k in rng.sample(range(300), 3)}
        for side in range(2):
            edits = common | {k: f"p{pair}y{side}x{k}" for k in rng.sample(range(300), 3)}
            texts[2 * pair + side] = " ".join(edits.get(k, word) for k, word in enumerate(base))
    expected = near_copies_by_all_pairs(texts)
    assert len({group for _, group, _ in expected.values()}) > 50
    out = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in out.collect()} == expected


def test_block_gives_only_the_links_between_its_sides(monkeypatch):
    monkeypatch.setattr(near_duplicates, "COLUMNS", 7)
    rng = random.Random(8)
    # Made-up sets: 40 versions of one, each without some of its shingles and with some of its own.
    sets = [set(rng.sample(range(50), 44)) | {100 * i + 1000 + k for k in range(i % 4)} for i in range(40)]
    component, is_row = [i % 5 for i in range(40)], [i % 3 == 0 for i in range(40)]
    block = pa.table({"doc_id": [10 * i for i in range(40)], "component": component, "is_row": is_row,
                      "size": [len(s) for s in sets], "shared": [sorted(s) for s in sets]})
    links = near_duplicates.linked_in_block(block, 80)
    expected = {(10 * i, 10 * j) for i in range(40) for j in range(40) if is_row[i] and not is_row[j]
                and component[i] != component[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])}
    assert 0 < len(expected) < 300
    assert sorted(zip(links["a"].to_pylist(), links["b"].to_pylist())) == sorted(expected)
    one_side = near_duplicates.linked_in_block(block.filter(block["is_row"]), 80)
    assert one_side.num_rows == 0


def test_star_links_join_chains_and_rings():
    rng = np.random.default_rng(5)
    chain = np.arange(1, 400)
    a, b = np.concatenate([chain, [1000, 1001, 1002]]), np.concatenate([chain - 1, [1001, 1002, 1000]])
    order = rng.permutation(len(a))
    node, least = star_links(a[order], b[order])
    assert dict(zip(node.tolist(), least.tolist())) == dict.fromkeys(range(1, 400), 0) | {1001: 1000, 1002: 1000}


def test_components_spread_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "_joined_locally", lambda links: links)
    links = spark.range(1, 60, numPartitions=7).selectExpr("id AS a", "id - 1 AS b").union(
        spark.createDataFrame([(70, 72), (72, 71), (80, 80)], "a long, b long"))
    got = {r.node: r.component for r in components.components(links).collect()}
    assert got == dict.fromkeys(range(60), 0) | {70: 70, 71: 70, 72: 70}


def test_mix_meets_its_targets_and_repeats(spark, docs, rows):
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    plan = mixing.mix_plan(sized, block_words=64, shards=5)
    got = {r.doc_id: r for r in plan.collect()}
    again = {r.doc_id: r for r in mixing.mix_plan(sized.repartition(7), block_words=64, shards=5).collect()}
    assert got == again and len(got) == len(rows)
    taken, target = Counter(), {}
    for i, text, source, _ in rows:
        n = len(WORD.findall(text or ""))
        words = sum(p.length for p in got[i].pieces)
        assert got[i].size == n and words <= 2 * n
        assert all(0 <= p.start and p.start + p.length <= n and 0 <= p.shard < 5 for p in got[i].pieces)
        taken[source] += words
        target[source] = got[i].target
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in got.values()))


def test_blocks_are_drawn_like_from_an_urn():
    rng = np.random.default_rng(5)
    drawn = Counter(mixing.draw_without_return(4, 6, 5, rng) for _ in range(20_000))
    for k in range(5):
        chance = math.comb(4, k) * math.comb(6, 5 - k) / math.comb(10, 5)
        assert drawn[k] / 20_000 == pytest.approx(chance, abs=0.015)
    # Counts of a corpus of many terabytes, an empty source and one with few blocks.
    quotas = np.array([3 * 10 ** 9, 0, 7, 10 ** 9], np.int64)
    split = mixing.split_quotas(quotas, 5, rng)
    assert (split.sum(axis=0) == quotas).all() and (split >= 0).all()
    assert np.ptp(split.sum(axis=1)) <= 5 and np.ptp(split[:, 0]) < 10 ** 6


def test_shards_of_the_mix_hold_every_piece_once(spark, docs):
    plan = mixing.mix_plan(docs.select("doc_id", "source", word_count("text").alias("size")), block_words=16, shards=4)
    pieces = sorted((r.doc_id, p.shard, p["pass"], p.start, p.length) for r in plan.collect() for p in r.pieces)
    dealt = mixing.shard_blocks(plan, 4).collect()
    assert sorted((r.doc_id, r.shard, r["pass"], r.start, r.length) for r in dealt) == pieces
    assert {r.shard for r in dealt} == set(range(4))


def test_shards_keep_groups_and_slots(spark, tmp_path):
    data = [(i, 100 + i % 7, f"g{i % 400 if i > 60 else 0}") for i in range(1500)]
    out = sharding.assign_shards(spark.createDataFrame(data, "doc_id long, size long, group string"), 6).collect()
    shards, sizes, slots = defaultdict(set), Counter(), defaultdict(list)
    for r in out:
        shards[r.group].add(r.shard)
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(out) == 1500 and all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values())


def test_quality_counts_match_plain_python(docs, rows):
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    for i, text, *_ in rows:
        w = WORD.findall(text or "")
        windows = [tuple(w[k:k + 8]) for k in range(len(w) - 7)]
        seen = Counter(windows)
        repeated = {k + j for k, x in enumerate(windows) if seen[x] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))
        assert not (r.base_failed and r.kept)


def test_packing_places_every_token_once(docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    import os

    import numpy as np

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    encoder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array(encoder.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t, *_ in rows}
    read, sequences = Counter(), defaultdict(list)
    for r in packing.pack_documents(docs).collect():
        assert zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32
        read[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert read == {i: len(x) for i, x in ids.items()}
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY


def test_best_fit_prefers_the_tightest_bin():
    import numpy as np

    assert packing.best_fit(np.array([6, 5, 4, 5]), 10) == [[0, 2], [1, 3]]


def test_toxicity_learns_terms_and_weighs_clauses(spark):
    # Insults are invented words, so that no real abuse is needed.
    rng = random.Random(5)
    rows = []
    for i in range(400):
        words = prose(1000 + i, 60)
        if i % 5 == 0:
            for _ in range(3):
                words.insert(rng.randint(0, 60), "zworkel" + rng.choice(["", "s", "ing"]))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    labelled = spark.createDataFrame(rows[:300], "doc_id long, text string, toxic int")
    grammar = toxicity.learn_grammar(labelled.drop("toxic"), labelled.drop("text"))
    scored = toxicity.score_toxicity(spark.createDataFrame(rows[300:], "doc_id long, text string, toxic int"), grammar)
    assert all((r.score >= 0.5) == (r.toxic == 1) for r in scored.collect())
    prior = toxicity.Grammar({})
    assert prior.score("you are an idiot") > 0.5 > prior.score("he said you are not an idiot")
    assert prior.score(None) == prior.score("") < 0.5
