"""Operators on texts against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
import time
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickflow.llm import html_text, language, licenses, line_dedup, mixing, simhash, sketches

DOCS = "doc_id bigint, text string, lang string, source string"


def words(rng: random.Random, n: int) -> list[str]:
    return [rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omikron pi".split()) + rng.choice("abcd") for _ in range(n)]


def jaccard(a: str, b: str) -> float:
    x, y = set(a.split()), set(b.split())
    return len(x & y) / len(x | y) if x | y else 0.0


def test_line_dedup_matches_comparing_all_pairs(spark):
    rng = random.Random(5)
    lines = [" ".join(words(rng, rng.choice([1, 2, 4, 5, 9, 20, 40]))) for _ in range(60)]
    for line in lines[:40]:  # near copies with a few words changed
        own = line.split()
        for _ in range(rng.randrange(3)):
            own[rng.randrange(len(own))] = rng.choice(words(rng, 3))
        lines.append(" ".join(own))
    rng.shuffle(lines)
    rows = [(i, "\n".join(lines[3 * i : 3 * i + 3] + [""]), "en", None) for i in range(len(lines) // 3)] + [(90, None, None, None), (91, "", None, None), (92, "  \t ", None, None)]
    flat = [(i, k, line) for i, text, *_ in rows for k, line in enumerate((text or "").split("\n")) if line.split()]
    gone = {b[:2] for n, b in enumerate(flat) if any(jaccard(a[2], b[2]) >= 0.8 for a in flat[:n])}
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert gone and len(got) == len(rows)
    for i, text, *_ in rows:
        want = None if text is None else "\n".join(line for k, line in enumerate(text.split("\n")) if (i, k) not in gone)
        assert got[i].text == want and got[i].n_removed == sum(d == i for d, _ in gone)


def test_line_dedup_of_near_copies_of_many_sizes_compares_few_pairs(spark, monkeypatch):
    rng, lines = random.Random(5), []
    for i in range(600):  # made-up near copies of one text, cut short in places and with some words replaced
        own = [f"common{k}" for k in range(rng.randint(60, 75))]
        for k in range(rng.randint(0, 8)):
            own[rng.randrange(len(own))] = f"own{i}x{k}"
        lines.append(" ".join(own))
    pairs, write = [], line_dedup.written

    def counted(df, name):
        found = write(df, name)
        if name == "line-pairs":
            pairs.append(found.count())
        return found

    monkeypatch.setattr(line_dedup, "written", counted)
    got = line_dedup.drop_repeated_lines(spark.createDataFrame([(i, line, None, None) for i, line in enumerate(lines)], DOCS))
    sets = [set(line.split()) for line in lines]
    alike = {i for i, w in enumerate(sets) if any(len(v & w) >= 0.8 * len(v | w) - 1e-9 for v in sets[:i])}
    assert {r.doc_id for r in got.collect() if r.n_removed} == alike
    assert sum(pairs) < 10 * len(lines), pairs


def test_line_dedup_of_repeated_rows_and_no_rows(spark):
    rows = [(1, "one two three\nfour", "en", "a")] * 2 + [(None, "four", None, None), (2, "four\nfive", "en", "a")]
    got = sorted((r.doc_id or 0, r.text) for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect())
    assert got[-1] == (2, "five") and len(got) == 4 and (got[1] == got[2])
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_line_dedup_of_a_row_without_an_id(spark):
    rows = [(None, "one two\nfour\nfour\na b c d e\na b c d e f", None, None), (None, None, None, None), (1, "four\nfive", None, None)]
    got = {(r.doc_id, r.text, r.n_removed) for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {(None, "one two\nfour\na b c d e", 2), (None, None, 0), (1, "five", 1)}


@pytest.mark.parametrize(("similarity", "left"), [(0.8, "a b c\na b c d\nx\nx y"), (0.75, "a b c\nx\nx y"), (0.5, "a b c\nx")])
def test_line_dedup_of_short_lines_at_lower_similarity(spark, similarity, left):
    docs = spark.createDataFrame([(1, "a b c\na b c d\nx\nx y", None, None)], DOCS)
    assert [r.text for r in line_dedup.drop_repeated_lines(docs, similarity).collect()] == [left]


def test_line_dedup_of_long_lines_matches_comparing_all_pairs(spark):
    rng = random.Random(11)
    lines = []
    for size in (58, 64, 65, 72, 90, 130, 160):
        own = [f"w{rng.randrange(3_000)}" for _ in range(size)]
        lines.append(" ".join(own))
        for changed in (size // 12, size // 9, size // 8):
            near = own[:]
            for i in rng.sample(range(size), changed):
                near[i] = f"w{rng.randrange(3_000)}"
            lines += ["\t ".join(near), " " + " ".join(own[changed * 2 :]) + "\r"]
    rng.shuffle(lines)
    gone = [any(jaccard(a, b) >= 0.8 for a in lines[:n]) for n, b in enumerate(lines)]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame([(1, "\n".join(lines), None, None)], DOCS)).first()
    assert 0 < sum(gone) == got.n_removed < len(lines) - 7
    assert got.text == "\n".join(line for line, g in zip(lines, gone, strict=True) if not g)


def test_long_lines_with_other_words_are_no_candidates(spark):
    rng = random.Random(12)
    lines = [[f"w{rng.randrange(100_000)}" for _ in range(150)] for _ in range(40)]
    lines.append(lines[0][:-8] + ["other"])
    docs = spark.createDataFrame([(1, "\n".join(map(" ".join, lines)), None, None)], DOCS)
    sets = line_dedup._word_sets(docs, 0.8).localCheckpoint()
    pairs = sets.alias("a").join(sets.alias("b"), (F.col("a.line_no") < F.col("b.line_no")) & line_dedup._may_be_alike("a", "b", 0.8))
    assert [tuple(r) for r in pairs.select("a.line_no", "b.line_no").collect()] == [(0, 40)]


def test_rare_words_of_lines_are_shuffled_once(spark, monkeypatch):
    rng, plans, compare = random.Random(13), [], line_dedup._later_of_alike

    def planned(docs, firsts, pairs, similarity):
        pairs.collect()
        plans.append(pairs._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0])
        return compare(docs, firsts, pairs, similarity)

    monkeypatch.setattr(line_dedup, "_later_of_alike", planned)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for tables too large to broadcast
    try:
        line_dedup.drop_repeated_lines(spark.createDataFrame([(i, " ".join(words(rng, 30)), None, None) for i in range(50)], DOCS))
    finally:
        spark.conf.set(threshold, before)
    assert len(re.findall(r"ReusedExchange \[.*\], Exchange hashpartitioning\(code#", plans[-1])) == 2, plans[-1]


@pytest.mark.parametrize("parts", [2, 3, 4])
def test_near_fingerprints_match_comparing_all_pairs(spark, parts):
    rng = random.Random(parts)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        for flips in range(1, 6):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), flips)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint bigint")
    got = {(r.a, r.b) for r in simhash.near_pairs(frame, 3, parts).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}


def test_components_of_a_chain_a_star_and_a_pair(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(201, 200)]
    got = {r.node: r.component for r in simhash.components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}


def test_near_duplicates_of_odd_texts(spark):
    text = " ".join(words(random.Random(3), 900))
    rows = [(5, text, None, None), (3, text.upper(), None, None), (7, text + " end", None, None), (8, None, None, None), (9, " \n", None, None), (4, "other words here", None, None), (None, "x", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: got[i].component_id for i in (3, 4, 5, 7, 8, 9)} == {3: 3, 5: 3, 7: 3, 4: 4, 8: 8, 9: 8}
    assert got[8].fingerprint == 0
    assert sorted(r.doc_id or 0 for r in simhash.keep_one_each(docs).collect()) == [0, 3, 4, 8]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_documents_that_share_an_id_but_no_text_all_stay(spark):
    a, b, c = (" ".join(words(random.Random(seed), 900)) for seed in (11, 12, 13))
    rows = [(1, a, None, None), (1, b, None, None), (1, b, None, None), (2, b + " end", None, None), (3, c, None, None), (3, a, None, None)]
    got = simhash.keep_one_each(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.text) for r in got) == sorted([(1, a), (1, b), (3, c)])


def test_budgets_go_to_siblings_before_they_go_up(spark):
    leaves = [("x", "a", 1.0, 1.0, 10.0), ("x", "b", 1.0, 1.0, 100.0), ("y", "c", 1.0, 1.0, 15.0), ("z", "d", 0.0, 1.0, 50.0)]
    frame = spark.createDataFrame(leaves, "top string, leaf string, weight_top double, weight_leaf double, supply double")
    got = {r.leaf: round(r.budget, 6) for r in mixing.share_out(frame, ["top", "leaf"], 60.0).collect()}
    assert got == {"a": 10.0, "b": 35.0, "c": 15.0, "d": 0.0}  # y lacks 15, which x takes; a lacks 12.5, which b takes
    full = {r.leaf: r.budget for r in mixing.share_out(frame, ["top", "leaf"], 1e6).collect()}
    assert full == {"a": 10.0, "b": 100.0, "c": 15.0, "d": 0.0}


def test_mixture_meets_its_weights(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(words(rng, rng.randrange(1, 30))), "en" if i % 4 else None, "big" if i % 3 else "small") for i in range(900)] + [(1000, None, None, None), (1001, "", "en", "big")]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix_sources(docs, {"source": F.col("source"), "lang": F.col("lang")}, {"source": {"small": 3.0}}, total=9000.0)
    size = F.size(F.split("text", " "))
    got = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(size).alias("n")).collect()}
    assert abs(got["small"] - 6750) < 60 and abs(got["big"] - 2250) < 60
    epochs = mixed.groupBy("doc_id").agg(F.count("*").alias("n"), F.max("epoch").alias("last"), F.countDistinct("epoch").alias("d")).where("n != last + 1 OR d != n")
    assert epochs.count() == 0
    assert mixing.mix_sources(docs.limit(0), {"source": F.col("source")}, {}).count() == 0


def test_sketches_estimate_shared_shingles():
    rng = random.Random(2)
    a = " ".join(f"{w}{i}" for i, w in enumerate(words(rng, 4000)))
    b = a[: len(a) // 2] + " ".join(f"{w}-{i}" for i, w in enumerate(words(rng, 2000)))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in (a, b)]
    x, y = sketches.sketch_of(a), sketches.sketch_of(b)
    assert abs(sketches.resemblance(x, y) - len(sets[0] & sets[1]) / len(sets[0] | sets[1])) < 0.15
    assert abs(sketches.containment(x, y) - len(sets[0] & sets[1]) / len(sets[0])) < 0.2
    assert abs(sketches.distinct_shingles(x) / len(sets[0]) - 1) < 0.3
    assert (sketches.from_text(sketches.to_text(x)) == x).all()
    assert sketches.resemblance(sketches.sketch_of(""), sketches.sketch_of(" \n")) == 1.0
    assert (sketches.merge(x, x) == x).all()


def test_next_text_goes_round_by_id(spark):
    ids = random.Random(4).sample(range(-500, 5000), 300)
    docs = spark.createDataFrame([(i, None if i % 7 == 0 else f"text {i}", None, None) for i in ids], DOCS)
    got = {r.doc_id: r.next_text for r in sketches.with_next_text(docs, rows_each=20).collect()}
    order = sorted(ids)
    assert got == {i: "" if j % 7 == 0 else f"text {j}" for i, j in zip(order, order[1:] + order[:1], strict=True)}
    edited = sketches.compare_with_edit(spark.createDataFrame([(1, "abcdefgh", "", ""), (2, "é", "", "")], DOCS)).orderBy("doc_id").collect()
    assert [r.edited_text for r in edited] == ["abcdefé", "é"]
    assert sketches.compare_with_edit(docs.limit(0)).count() == 0


def test_license_phrases_and_rules(spark):
    rows = [
        (1, "Licensed UNDER the MIT-License. under the mit license", None, None),
        (2, "This is licensed under the GNU General Public License, version 3, and cc-by-nc.", None, None),
        (3, None, None, None),
        (4, "permit licenses; the limits", None, None),
    ]
    got = {r.doc_id: r.s for r in spark.createDataFrame(rows, DOCS).select("doc_id", licenses.scan_licenses(F.col("text")).alias("s")).collect()}
    assert [(p.word, p.label) for p in got[1].places] == [(1, "mit"), (5, "mit")]
    assert {d.label for d in got[2].detections} == {"gpl-3"} and [p.label for p in got[2].places] == ["cc-by-nc"]
    assert got[3].n_words == 0 and not got[4].places and not got[4].detections
    assert len(licenses.rules()) > 200


def labels_of(text: str) -> set[str]:
    line = b" " + b" ".join(text.encode().translate(licenses.NORMAL).split()) + b" "
    ordered = licenses.rules()
    return {label for _, _, label, _ in licenses._detect(line, ordered, licenses.by_start(ordered))}


def match_of(tree, rng: random.Random) -> str:
    """A random text that a parsed pattern matches; optional parts come or not."""
    out = ""
    for op, value in tree:
        match str(op):
            case "LITERAL":
                out += chr(value)
            case "NOT_LITERAL":
                out += "q"
            case "IN":
                kind, first = rng.choice(value)
                out += chr(first if str(kind) == "LITERAL" else rng.randint(*first))
            case "BRANCH":
                out += match_of(rng.choice(value[1]), rng)
            case "SUBPATTERN":
                out += match_of(value[3], rng)
            case "MAX_REPEAT" | "MIN_REPEAT":
                out += "".join(match_of(value[2], rng) for _ in range(rng.randint(value[0], min(value[1], value[0] + 3))))
            case other:
                assert other in ("ASSERT", "ASSERT_NOT"), other
    return out


def test_no_license_rule_is_ruled_out_where_it_matches():
    rng = random.Random(8)
    ordered = licenses.rules()
    places = licenses.by_start(ordered)
    for rule in ordered:
        tree = re._parser.parse(rule.pattern.pattern.decode())
        for _ in range(40):
            line = match_of(tree, rng).encode() + b" "
            assert rule.pattern.search(line) and rule in licenses._possible(line, ordered, places), line


@pytest.mark.parametrize(
    ("text", "label"),
    [
        ("This dataset is available under CC BY 4.0.", "cc-by"),
        ("released under GPL-3.0", "gpl-3"),
        ("Creative Commons Attribution-Share Alike License", "cc-by-sa"),
        ("Creative Commons Attribution-Non-Commercial License", "cc-by-nc"),
        ("the Expat license", "mit"),
        ("Creative Commons Zero 1.0 Universal Public Domain Dedication", "cc0"),
    ],
)
def test_licenses_named_without_other_hints(text, label):
    assert labels_of(text) == {label}


@pytest.mark.parametrize(
    ("text", "label"),
    [
        ("Licensed under CC BY-NC 4.0", "cc-by-nc"),
        ("GNU Lesser General Public License version 3", "lgpl-3"),
        ("GNU Affero General Public License, version 3", "agpl-3"),
    ],
)
def test_a_license_name_inside_a_longer_one_does_not_count(text, label):
    assert labels_of(text) == {label}
    assert labels_of(f"{text}. Apache License 2.0") == {label, "apache-2"}


REDISTRIBUTION = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. "
)


@pytest.mark.parametrize(
    ("text", "label"),
    [
        ("under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License", "gpl-3"),
        ("the GNU General Public License", "gpl"),
        ("the Apache License", "apache"),
        ("It is GPLv3.", "gpl-3"),
        ("Permission is hereby granted, free of charge, to any person", "mit"),
        ("Redistribution and use in source and binary forms", "bsd"),
        (REDISTRIBUTION + "THIS SOFTWARE IS PROVIDED BY", "bsd-2"),
        (REDISTRIBUTION + "3. Neither the name of the copyright holder", "bsd-3"),
        (REDISTRIBUTION + "3. All advertising materials mentioning features", "bsd-4"),
    ],
)
def test_licenses_by_their_notices_and_texts(text, label):
    assert labels_of(text) == {label}


# Made-up pages: each text that must be left out says so.
PAGE = """<html><head><title>out</title></head><body><nav><a href=x>out out</a></nav><div class="cookie-notice">out out</div>{open}<h1>A &amp; B</h1>
<p>One <b>tw</b>o<br>three<div class="ad">out of it</div><p>Four &lt;five<form>out</form><script>out</script></p>{close}<section id="comments"><p>out out out out</p></section>
<aside>out</aside><footer>out</footer></body></html>"""


@pytest.mark.parametrize(("opened", "closed"), [("<article>", "</article>"), ("<div>", "</div>")])
def test_main_text_leaves_out_the_rest(spark, opened, closed):
    page = PAGE.format(open=opened, close=closed)
    pages = spark.createDataFrame([(i, page) for i in range(3)] + [(8, None), (9, "")], "page_id bigint, html string")
    marked = spark.createDataFrame([(i, PAGE.format(open="<article>", close="</article>")) for i in range(30)], "page_id bigint, html string")
    weights = html_text.learn_weights(marked)
    got = {r.page_id: r.t for r in pages.select("page_id", html_text.main_text(F.col("html"), weights).alias("t")).collect()}
    assert got[0] == "A & B One two three Four <five" and got[8] == got[9] == ""
    assert html_text.learn_weights(pages.limit(0))["word", "menu"] < 0


@pytest.mark.parametrize(
    ("opened", "closed"),
    [
        ('<div class="content has-sidebar">', "</div>"),
        ('<article class="post comments-open">', "</article>"),
        ('<main class="sidebar"><div id="with-ads">', "</div></main>"),
        ('<article class="sponsored">', "</article>"),
    ],
)
def test_names_that_only_tell_of_a_part_leave_the_article(opened, closed):
    weights = {("word", "article"): 3.0, ("word", "body"): 3.0}
    page = PAGE.format(open=opened, close=closed).replace("<body>", '<body class="modal-open sidebar">')
    assert html_text.best_region(page, weights) == "A & B One two three Four <five"


@pytest.mark.parametrize("name", ["sidebar", "site-footer", "main_nav", "cookie-notice", "post-comments", "ad-300x250", "widget-2", "header__search"])
def test_compound_names_of_parts_are_left_out(name):
    page = f'<body><p>One two three</p><div class="box {name}">out out</div></body>'
    assert html_text.best_region(page, {("word", "body"): 3.0}) == "One two three"


def test_weights_are_learned_from_the_few_marked_pages(spark):
    plain, article = (PAGE.format(open=f"<{tag}>", close=f"</{tag}>") for tag in ("div", "article"))
    few = spark.createDataFrame([(i, article if i % 20 == 0 else plain) for i in range(200)], "page_id bigint, html string")
    assert html_text.learn_weights(few, most_pages=10) == html_text.learn_weights(few.where("page_id % 20 = 0"))


def test_language_of_held_out_texts(spark):
    rng = random.Random(6)
    syllables = {"aa": "ka ki ku to ta".split(), "bb": "str elm ong und".split()}
    rows = [(i, " ".join(rng.choice(syllables[lang]) + rng.choice(syllables[lang]) for _ in range(20)), lang, None) for i in range(200) for lang in (("aa", "bb")[i % 2],)]
    docs = spark.createDataFrame(rows, DOCS)
    model = language.fit(*language.sample(docs.where("doc_id < 100"), 20))
    odd = spark.createDataFrame([(1, None, None, None), (2, "12 !!", None, None)], DOCS)
    got = docs.where("doc_id >= 100").unionByName(odd).select("lang", language.predict(F.col("text"), model).alias("p")).collect()
    assert all(r.p.lang == (r.lang or "und") and 0 <= r.p.score <= 1 for r in got)
    assert language.fit([], []).languages == []


def test_span_hashes_depend_on_the_bytes_alone():
    from tickflow.llm.pretokens import span_hashes

    data = np.frombuffer(b"abc abc xbc", np.uint8)
    h = span_hashes(data, np.array([0, 4, 8]), np.array([3, 7, 11]))
    assert h[0] == h[1] != h[2]


def test_broken_pages_take_time_in_proportion():
    start = time.process_time()
    many = 300_000
    assert html_text.best_region("<p>a &amp; b</p>" + "<a " * many, {("word", "body"): 1.0}).startswith("a & b <a <a")
    assert html_text.best_region("<b>" * many + "word" + "</i>" * many, {("word", "body"): 1.0}) == "word"
    assert html_text.best_region("<p>5 < 6</p><!-- left > open <b", {("word", "body"): 1.0}) == "5 < 6"
    assert time.process_time() - start < 20


def test_columns_named_like_results_are_replaced(spark):
    docs = spark.createDataFrame([(1, "a b c d e", "en", "s", 7), (2, "a b c d e", "en", "s", 7)], DOCS + ", n_removed int")
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns.count("n_removed") == 1 and {r.doc_id: r.n_removed for r in got.collect()} == {1: 0, 2: 1}
    docs = docs.select("doc_id", "text", "source", F.lit(5).alias("epoch"), F.lit("x").alias("rest"), F.lit("y").alias("whole"), F.lit("z").alias("stop"))
    mixed = mixing.mix_sources(docs, {"source": F.col("source")}, {})
    assert mixed.columns.count("epoch") == 1 and {(r.doc_id, r.epoch, r.rest, r.whole) for r in mixed.collect()} == {(1, 0, "x", "y"), (2, 0, "x", "y")}


def test_a_filter_on_the_language_predicts_it_once(spark, capsys):
    docs = spark.createDataFrame([(1, "some text", None, None)], DOCS)
    model = language.fit(["some text", "ein Text"], ["en", "de"])
    found = docs.withColumn("lang", language.predict(F.col("text"), model)["lang"]).where("lang != 'und'")
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert [r.lang for r in found.collect()] == ["en"]


def test_hashing_words_takes_little_memory_beside_the_text():
    from tickflow.llm.pretokens import word_hashes

    data = np.frombuffer(random.Random(6).randbytes(8_000_000), np.uint8)
    ends = np.r_[np.arange(16, 4_000_000, 16), 4_400_000, np.arange(4_400_016, 8_000_001, 16)]  # one word is long
    starts = np.r_[0, ends[:-1]]
    tracemalloc.start()
    hashes = word_hashes(data, starts, ends)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * len(data)
    for i in (0, 9_000, 249_999, 250_000, len(ends) - 1):
        assert hashes[i] == word_hashes(data[starts[i] : ends[i]], np.array([0]), np.array([ends[i] - starts[i]]))[0]
