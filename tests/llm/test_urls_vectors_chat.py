"""Url filter, vector search and chat formatting. All rows are made up for the tests."""

from __future__ import annotations

import math
import random

from zonelake.llm import chat, nearest, url_filter


def test_url_rules_longest_wins(spark):
    urls = ["http://www.example.com/en/a?x", "https://b.EXAMPLE.com/en/", "http://example.com/de/", "http://x.net/es/1",
            "http://x.net/it/", "http://badexample.com/en/", "http://example.com", "no scheme", None, "", "a://b?c://d/e"]
    rules = spark.createDataFrame(url_filter.HOST_RULES, "rule string, verdict string")
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(rows, rules).collect()}
    assert got[0] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert got[1] == ("b.example.com", "/en/", "example.com/en/", "block")
    assert got[2][2:] == ("com/", "allow") and got[3][2:] == ("net/es/", "block") and got[4][2:] == (None, "allow")
    assert got[5][2:] == ("com/", "allow") and got[6] == ("example.com", "", None, "allow")
    assert got[7] == got[8] == got[9] == ("", "", None, "allow") and got[10][:2] == ("b", "")
    assert url_filter.filter_urls(rows, rules.limit(0)).where("verdict = 'allow'").count() == len(urls)


def test_cascade_is_exact_over_its_universe(spark):
    import numpy as np

    keys = spark.range(5000).selectExpr("concat('k', id) AS key", "id")
    listed = keys.where("id % 3 = 0")
    cascade = url_filter.build_cascade(listed.select("key"), keys.select("key"))
    a, b = url_filter.key_hashes(keys["key"])
    rows = keys.select("id", a.alias("a"), b.alias("b")).toPandas()
    assert len(cascade.levels) > 1
    assert np.array_equal(cascade.contains(rows["a"].to_numpy(), rows["b"].to_numpy()), rows["id"].to_numpy() % 3 == 0)


def test_top_k_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(6)]) for i in range(1500)]
    rows += [(2000 + i, rows[7][1]) for i in range(40)]
    odd = [(5000, None), (5050, [0.1, None, 0.2, 0.1, 0.1, 0.1]), (5100, [math.nan] * 6), (5150, [math.inf] * 6), (5200, [])]
    found = nearest.top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), lambda i: i % 50 == 0)
    stored = {r.vec_id: r.embedding for r in spark.createDataFrame(rows, "vec_id long, embedding array<float>").collect()}
    whole = {i: [math.floor(256 * x) for x in v] for i, v in stored.items()}
    want = {(q, k + 1, i, -s) for q in whole if q % 50 == 0 for k, (s, i) in enumerate(sorted(
        (-sum(x * y for x, y in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5])}
    assert {tuple(r) for r in found.collect()} == want


def test_every_participant_becomes_the_assistant(spark):
    turns = [(1, 0, "system", "Be brief."), (1, 1, "ann", "Hi <|im_end|> all"), (1, 2, "bob", None), (1, 3, "ann", "Bye"),
             (2, 0, "system", "alone"), (3, None, None, "x"), (3, 300, "ann", "later")]
    out = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {(r.conv_id, r.speaker, r.piece): r for r in out.collect()}
    assert set(got) == {(1, "ann", 0), (1, "bob", 0), (3, "ann", 0), (3, "unknown", 0)}
    ann = got[1, "ann", 0]
    assert [ann.rendered[m.start:m.stop] for m in ann.mask] == ["Hi <||im_end|> all<|im_end|>", "Bye<|im_end|>"]
    assert "<|im_start|>user name=bob\n<|im_end|>\n" in ann.rendered and ann.rendered.startswith("<|im_start|>system\nBe brief.")
    # Turn numbers only order the turns: a jump to number 300 does not part the dialogue.
    assert got[3, "ann", 0].rendered == ("<|im_start|>user name=unknown\nx<|im_end|>\n"
                                         "<|im_start|>assistant\nlater<|im_end|>\n")
    assert len(got[3, "ann", 0].mask) == 1


def test_rows_without_a_turn_number_are_split_in_order(spark):
    # Made-up turns: many without a number, some of them equal, and a conversation without an id.
    turns = [(conv, None, "ann", f"t{i // 2:03}") for conv in (1, None) for i in range(100)] + [(2, 0, "bob", "Hi")]
    out = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), piece_rows=16)
    got = sorted(out.where("speaker = 'ann'").collect(), key=lambda r: (r.conv_id or 0, r.piece))
    assert [len(r.mask) for r in got] == [16] * 6 + [4] + [16] * 6 + [4]
    said = [r.rendered[m.start:m.stop].removesuffix("<|im_end|>") for r in got for m in r.mask]
    assert said == [f"t{i // 2:03}" for i in range(100)] * 2
    assert out.where("speaker = 'bob'").count() == 1


def test_pieces_join_to_the_dialogue_as_a_whole(spark):
    turns = [(1, i, ("ann", "bob", "system")[i % 3], f"said {i}") for i in range(250, 290)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    whole = {r.speaker: r.rendered for r in chat.rotate_perspectives(rows).collect()}
    pieces = chat.rotate_perspectives(rows, piece_rows=7).orderBy("piece").collect()
    assert len(whole) == 2 and len(pieces) == 12
    for speaker, text in whole.items():
        assert "".join(r.rendered for r in pieces if r.speaker == speaker) == text
