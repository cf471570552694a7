"""URL rules, repeated lines and quality rules on small rows made up for these tests."""

import re
from collections import Counter, defaultdict

import pytest

from rancor.llm.line_dedup import drop_repeated_lines
from rancor.llm.line_quality import judge_quality, keep_good_documents
from rancor.llm.url_filter import Rule, build_cascade, judge_urls

RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/")]
SCHEMA = "doc_id long, text string, source string, n_lines string"
SPACES = " \t\n\x0b\f\r"
LONG = "A line that is long enough to count"


def test_longest_rule_covers_subdomains(spark):
    cases = {
        "https://Blog.Example.com/en/1?x=/": ("com", "example.com/en/", "block"),
        "http://www.example.com/en/": ("", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("", "com/", "allow"),
        "http://example.com": ("", None, "allow"),
        "http://example.org/en/#://example.com/en/": ("", None, "allow"),
        "example.com/en/": ("", None, "allow"),
        "": ("", None, "allow"),
        None: ("", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases] * 2, "url string, rule string")
    rows = judge_urls(pages, RULES).collect()
    assert len(rows) == 2 * len(cases)
    assert all((r["rule"], r["verdict"]) == cases[r["url"]][1:] for r in rows)
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert {r["verdict"] for r in judge_urls(pages, []).collect()} == {"allow"}


def test_cascade_is_exact_on_its_universe(spark):
    universe = spark.range(5000).selectExpr("cast(id as string) key")
    listed = universe.filter("cast(key as int) % 50 = 0")
    cascade = build_cascade(listed, universe, 200)  # too small a bound: more levels, same answers
    assert len(cascade.levels) > 1
    found = {r["key"] for r in universe.filter(cascade.contains(universe["key"])).collect()}
    assert found == {str(i) for i in range(0, 5000, 50)}


def expected_lines(rows):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACES))

    holders = defaultdict(list)
    for doc_id, text, *_ in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(doc_id)
    result = Counter()
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id]
        result[doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    return result


def test_repeated_lines_stay_in_the_last_document(spark):
    rows = [
        (1, f"first\n{LONG}\n\nlast\n", "a", "x"), (2, f" {LONG.upper()}\t\n{LONG}", "a", "x"), (3, LONG, None, "x"),
        (4, f"{LONG} twice\n{LONG} twice", "a", "x"), (5, f"{LONG} twice", "a", None), (6, None, None, None),
        (7, "", "b", "x"), (8, "short\n" * 5, "b", "x"), (9, "short\n" * 3000 + LONG, "b", "x"),
        (10, "É" * 19 + "\n" + "É" * 20, "b", "x"), (11, "É" * 20, "b", "x"), (12, "É" * 20, "b", "x"),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    result = drop_repeated_lines(docs)
    got = Counter((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in result.collect())
    assert got == expected_lines(rows)
    assert set(docs.columns) <= set(result.columns)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_rows_without_id_or_repeated_survive(spark):
    docs = spark.createDataFrame([(None, LONG, "a", "x")] * 2 + [(3, LONG, "a", "x")] * 2, SCHEMA)
    assert Counter((r["doc_id"], r["text"]) for r in drop_repeated_lines(docs).collect()) == {
        (None, ""): 2, (3, LONG): 2}


def expected_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if x.strip(SPACES)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


@pytest.mark.parametrize("text", [
    None, "", " \t", "one", "one two", "a b c a b c", "a a a a", "a a a a a b b b", "x # $$ <b>\n\nx # $$ <b>\n x",
    "no break é ü\r\nb", " ".join(map(str, range(300))) * 3, "w " * 20_000])
def test_word_counts(spark, text):
    row = judge_quality(spark.createDataFrame([(1, text, None, "x")], SCHEMA)).first()
    assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == \
        expected_counts(text)


def test_documents_of_boilerplate_go_and_copies_stay(spark):
    def own(i):
        return " ".join(f"word{i}x{j}" for j in range(60))

    notice = "\n".join(" ".join(f"notice{k}n{j}" for j in range(12)) for k in range(6))
    rows = [(i, f"{own(i)}\n{notice}", "site", "x") for i in range(60)]
    rows += [(100, f"just this\n{notice}", "site", "x"), (101, f"just this\n{notice}", "other", "x")]
    rows += [(200 + i, own("same"), "site", "x") for i in range(30)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r["doc_id"] for r in keep_good_documents(docs).collect()}
    assert kept == {r[0] for r in rows} - {100}
    assert keep_good_documents(docs).columns == docs.columns
    assert keep_good_documents(docs.limit(0)).count() == 0


def made_up_words(name, n):
    return " ".join(f"{name}w{j}" for j in range(n))


def test_pages_that_are_mostly_shared_lines_are_different_documents(spark):
    menu = "\n".join(made_up_words(f"menu{k}", 10) for k in range(19))
    rows = [(i, f"{menu}\n{made_up_words(f'page{i}', 10 + i % 11)}", "site", "x") for i in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert judge_quality(docs).filter("kept").count() == 0


def test_edited_copies_are_not_boilerplate(spark):
    article = [made_up_words(f"part{k}", 40).split() for k in range(8)]
    rows = []
    for i in range(100):
        lines = [list(line) for line in article]
        for k in (i % 8, (i + 3) % 8):
            lines[k][i * 7 % 40] = f"edit{i}"
        rows.append((i, "\n".join(map(" ".join, lines)), "site", "x"))
    assert judge_quality(spark.createDataFrame(rows, SCHEMA)).filter("kept").count() == 100


def test_boilerplate_does_not_depend_on_the_size_of_the_host(spark):
    menu = "\n".join(made_up_words(f"menu{k}", 10) for k in range(9))
    pages = [(i, f"{menu}\n{made_up_words(f'page{i}', 10)}", host, "x") for host in ("large", "small") for i in range(12)]
    articles = [(100 + i, made_up_words(f"article{i}", 60), "large", "x") for i in range(1000)]
    kept = judge_quality(spark.createDataFrame(pages + articles, SCHEMA)).filter("kept")
    assert {r["id"] for r in kept.collect()} == {r[0] for r in articles}


def test_kept_documents_lose_boilerplate_lines(spark):
    rows = [(i, f"Home\n\n{made_up_words(f'article{i}', 60)}\n HOME \nlast {i}", host, "x")
            for i in range(12) for host in ("site", None)] * 2
    rows.append((0, rows[0][1], "other", "x"))
    got = Counter((r["doc_id"], r["source"], r["text"]) for r in keep_good_documents(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == Counter((i, host, text if host == "other" else f"\n{made_up_words(f'article{i}', 60)}\nlast {i}")
                          for i, text, host, _ in rows)
