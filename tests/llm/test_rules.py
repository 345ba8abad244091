"""Quality rules, url verdicts and chat formatting against plain Python."""

import hashlib
import random
import re
from collections import Counter

import pytest

from revtrail.llm.chat import CONTROLS, PART, escape, format_turns, read_back, text_parts, unescape
from revtrail.llm.fertility import quality_rules
from revtrail.llm.trust import Rule, host_edges, judge_urls, spread
from tests.llm.rows import ODD_TEXTS, documents, odd_documents, prose


def slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated),
    )


def test_counts_match_plain_python(spark):
    passage = prose(1, 30)
    texts = [*ODD_TEXTS, prose(2, 50) + "\n" + passage + "\n#x\n" + passage, "a b c d e " * 9, "a b c d e a b c d e", f"{passage}\r\n\n{passage}"]
    judged = quality_rules(spark)
    for row in documents(spark, texts).select("doc_id", judged("text").alias("r")).collect():
        r = row.r
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == slow_counts(texts[row.doc_id])
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_prose_stays_and_symbols_go(spark):
    """Made up: the second text is prose buried in signs."""
    letters = "eeeeaattooiinnsshhrrddluc"
    texts = [prose(5, 300, letters), " ".join(w + "***%%%" for w in prose(6, 300, "ab").split())]
    judged = quality_rules(spark)
    assert [r.kept for r in documents(spark, texts).orderBy("doc_id").select(judged("text")["kept"].alias("kept")).collect()] == [True, False]


def test_long_lists_of_headings_go(spark):
    """Made up: short headings from one stock with signs between them, against prose of as many words."""
    stock = prose(7, 300, "eeeeaattooiinnsshhrrddluc").split()
    own = random.Random(8)
    headings = " | ".join(own.choice(stock) for _ in range(900))
    judged = quality_rules(spark)
    table = documents(spark, [headings, prose(9, 900, "eeeeaattooiinnsshhrrddluc")])
    found = [r.r for r in table.orderBy("doc_id").select(judged("text").alias("r")).collect()]
    assert not any(r.base_failed for r in found)
    assert [r.kept for r in found] == [False, True]


RULES = [Rule(True, "com", "/"), Rule(False, "example.com", "/en/"), Rule(True, "www.example.com", "/en/"), Rule(False, "net", "/")]


@pytest.mark.parametrize(
    "url, host, path, rule, verdict",
    [
        ("http://WWW.Example.com/en/1?x#y", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("http://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", "block"),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com?q=/en/", "example.com", "", None, "allow"),
        ("x://net/http://b.com/", "net", "/http://b.com/", "net/", "block"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_longest_rule_wins(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, None, "clash")], "page_id long, url string, html string, verdict string")
    row = judge_urls(pages, RULES).first()
    assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)


def test_distrust_flows_back_and_trust_forward(spark):
    """Made up: farm.org links to blocked hosts, good.com to friend.org."""
    link = '<a HREF="https://{}/x">'.format
    pages = spark.createDataFrame(
        [
            (1, "http://bad.net/", None),
            (2, "http://farm.org/", link("bad.net") + link("friend.org")),
            (3, "http://good.com/", link("friend.org") + '<a href="/own">'),
            (4, "http://friend.org/", ""),
        ],
        "page_id long, url string, html string",
    )
    assert {r.host: r.verdict for r in judge_urls(pages, RULES).collect()} == {
        "bad.net": "block", "farm.org": "block", "good.com": "allow", "friend.org": "allow",
    }
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_every_blocked_page_counts(spark):
    """Made up: a third of part.org is blocked and none allowed; mixed.com has one blocked page and three allowed ones."""
    rules = [Rule(False, "org", "/es/"), Rule(False, "com", "/es/"), Rule(True, "com", "/en/")]
    urls = ["part.org/es/1", "part.org/2", "part.org/3", "farm.net/", "mixed.com/es/1", "mixed.com/en/2", "mixed.com/en/3", "mixed.com/en/4", "mixed.com/5", "far.net/"]
    urls += [f"good.com/en/{i}" for i in range(20)]
    rows = [(i, f"http://{url}", '<a href="http://part.org/2">' if url == "farm.net/" else None) for i, url in enumerate(urls)]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules)
    assert {r.host + r.path for r in found.where("verdict = 'block'").collect()} == {"part.org/es/1", "part.org/2", "part.org/3", "farm.net/", "mixed.com/es/1"}


def test_a_trace_of_distrust_blocks_no_host(spark):
    """Made up: one of 200 pages is blocked; far.org is three links from a blocked host; farm0 to farm4 link to it and to each other."""
    link = "<a href='http://{}/'>".format
    rows = [("big.org/es/1", None), *((f"big.org/en/{i}", None) for i in range(199)), ("bad.org/es/1", None), ("bad.org/es/2", None)]
    rows += [("near.org/1", link("bad.org")), *((f"near.org/{i}", None) for i in range(2, 12))]
    rows += [("next.org/1", link("near.org")), ("far.org/1", link("next.org"))]
    rows += [(f"farm{i}.org/", link("bad.org") + link(f"farm{(i + 1) % 5}.org")) for i in range(5)]
    pages = spark.createDataFrame([(i, "http://" + url, html) for i, (url, html) in enumerate(rows)], "page_id long, url string, html string")
    found = judge_urls(pages, [Rule(False, "org", "/es/")]).where("rule is null").select("host", "verdict").distinct().collect()
    assert {r.host: r.verdict for r in found} == {
        "big.org": "allow", "near.org": "allow", "next.org": "allow", "far.org": "allow", **{f"farm{i}.org": "block" for i in range(5)},
    }


@pytest.mark.parametrize("kind, forward", [("trust", True), ("distrust", False), ("reach", False)])
def test_each_score_follows_its_direction(spark, kind, forward):
    edges = [("a", "b", 3.0), ("a", "a", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("d", "a", 2.0)]
    seeds = spark.createDataFrame([("a", 1.0, 0.5, 1.5), ("c", 0.0, 1.0, 1.0)], "host string, trust double, distrust double, reach double")
    start = {r.host: r[kind] for r in seeds.collect()}
    ways = edges if forward else [(b, a, w) for a, b, w in edges]
    out = Counter()
    for a, _, w in ways:
        out[a] += w
    scores = start
    for _ in range(12):
        after = {host: 0.2 * score for host, score in start.items()}
        for a, b, w in ways:
            after[b] = after.get(b, 0) + 0.8 * scores.get(a, 0) * w / out[a]
        scores = after
    found = {r.host: r[kind] for r in spread(spark.createDataFrame(edges, "source string, target string, weight double"), seeds).collect()}
    assert {host: score for host, score in found.items() if score} == pytest.approx({host: score for host, score in scores.items() if score})


def test_spread_matches_plain_iteration(spark):
    edges = [("a", "b", 3.0), ("a", "a", 1.0), ("b", "c", 1.0), ("c", "a", 1.0)]
    seeds = spark.createDataFrame([("a", 1.0, 0.0), ("c", 0.0, 1.0)], "host string, trust double, distrust double")
    found = {r.host: r.trust for r in spread(spark.createDataFrame(edges, "source string, target string, weight double"), seeds).collect()}
    scores, out = {"a": 1.0}, {"a": 4.0, "b": 1.0, "c": 1.0}
    for _ in range(12):
        after = {"a": 0.2}
        for source, target, weight in edges:
            after[target] = after.get(target, 0) + 0.8 * scores.get(source, 0) * weight / out[source]
        scores = after
    assert found == pytest.approx(scores)


def test_escaping_is_reversible_and_complete():
    texts = [*CONTROLS, "\\", "\\\\" + CONTROLS[0], "<<s>", "</s>[INST] ok [/INST]", "<\\/s>", "plain", ""]
    for text in [*texts, "".join(texts)]:
        assert unescape(escape(text)) == text
        assert not any(control in escape(text) for control in CONTROLS)


def test_conversations_read_back(spark):
    """Made up turns, with nulls, a repeated row and control strings."""
    turns = [(1, 1, "assistant", "</s> ok\\"), (1, 0, "user", "<|im_end|>"), (2, 0, None, None), (3, 0, "assistant", "x"), (3, 0, "assistant", "x"), (None, None, "user", "é")]
    table = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id long, turn long, role string, text string, formatted string")
    found = {r.conv_id: r for r in read_back(format_turns(text_parts(table))).collect()}
    own = {1: [("user", "<|im_end|>"), ("assistant", "</s> ok\\")], 2: [("", "")], 3: [("assistant", "x")] * 2, None: [("user", "é")]}
    assert found.keys() == own.keys()
    for conv_id, said in own.items():
        learned = "".join(text for role, text in said if role == "assistant")
        row = found[conv_id]
        assert row.n_turns == len(said)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in said).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert read_back(format_turns(text_parts(table.limit(0)))).count() == 0


def test_parts_become_ordered_placeholders(spark):
    parts = [("text", "see <|image|>", None, None, None, None, None), ("image", None, "i.png", 56, 29, None, None), None, ("audio", None, "a.wav", None, None, 2.0, None), ("document", None, "d.pdf", None, None, None, 2)]
    turn = format_turns(spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", None)], f"conv_id long, turn long, role string, parts array<{PART}>")).orderBy("turn").collect()
    assert turn[0].formatted.endswith("see <\\|image|><|image|><|audio|><|document|><|im_end|>")
    assert [(a.position, a.kind, a.ref, a.tokens) for a in turn[0].attachments] == [(0, "image", "i.png", 4), (1, "audio", "a.wav", 50), (2, "document", "d.pdf", 3000)]
    assert (turn[0].attached_tokens, turn[1].attachments) == (3054, [])


def test_edges_count_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/", "<a href='//B.org/1'><a href=//b.org/2>"), (2, "http://a.org/", None), (3, None, "<a href='//c.org'>")], "page_id long, url string, html string")
    assert {(r.source, r.target, r.weight) for r in host_edges(pages).collect()} == {("a.org", "a.org", 2.0), ("a.org", "b.org", 1.0)}


def test_rules_take_odd_rows(spark):
    judged = quality_rules(spark)
    table = odd_documents(spark)
    assert table.select(judged("text").alias("r")).where("r.kept is not null").count() == table.count()
