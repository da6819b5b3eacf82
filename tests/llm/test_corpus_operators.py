"""Corpus operators against brute force on small made-up rows, odd rows included."""

import random
import time
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelkit.llm import (
    decontamination,
    deobfuscation,
    html_extraction,
    mixing,
    near_dedup,
    personal_data,
    quality_classifier,
    quality_rules,
    sharding,
    substring_dedup,
    toxicity,
)
from panelkit.llm.deobfuscation import Restorer, letter_counts

DOCS = "doc_id long, text string, source string, size string, row string, shard string"


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(3)
    base = [prose(rng, rng.randint(5, 300)) for _ in range(30)]
    near = base[0].split()
    near[len(near) // 2] = "changed"
    passage = prose(rng, 70)
    odd = [None, "", " \n\t", "word", "one two three", base[1], base[1], " ".join(near), prose(rng, 9000)]
    return [*base, *odd, f"{base[2]} {passage} end", f"start {passage} {base[3]}", passage]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "a", "b"][i % 3], "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_shards_have_exact_sizes_and_gapless_slots(docs, empty, texts):
    rows = sharding.shuffle_into_shards(docs, 4, ["doc_id"]).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for shard, n in Counter(r.shard for r in rows).items():
        assert n in (len(texts) // 4, len(texts) // 4 + 1)
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    assert rows[0].source in (None, "a", "b") and rows[0].row == "y"
    again = {r.doc_id: (r.shard, r.slot) for r in sharding.shuffle_into_shards(docs.repartition(2), 4, ["doc_id"]).collect()}
    assert again == {r.doc_id: (r.shard, r.slot) for r in rows}
    assert sharding.shuffle_into_shards(empty, 4, ["doc_id"]).count() == 0


def test_communication_matrix_keeps_margins_and_follows_the_uniform_law():
    totals = Counter()
    for seed in range(400):
        matrix = sharding.communication_matrix([6, 4], 2, seed)
        assert [sum(row) for row in matrix] == [6, 4] and [sum(c) for c in zip(*matrix)] == [5, 5]
        totals[matrix[0][0]] += 1
    assert abs(totals[3] / 400 - 120 / 252) < 0.1  # C(6,3) * C(4,2) / C(10,5)


def test_measures_match_plain_counts(docs, texts, empty):
    text = F.coalesce("text", F.lit(""))
    measures = (quality_rules.word_count, quality_rules.repeated_words, quality_rules.duplicate_lines)
    for row in docs.select("doc_id", *(m(text).alias(m.__name__) for m in measures)).collect():
        words = (texts[row.doc_id] or "").split()
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        assert (row.word_count, row.repeated_words) == (len(words), len(covered))
    rules = quality_rules.apply_rules(docs)
    assert rules.count() == len(texts) and quality_rules.apply_rules(empty).count() == 0


def test_rules_reject_junk_whatever_their_order(spark):
    rows = [(1, "good words in a row that say something new each time"), (2, "a## b$$ c%% d&&"), (3, "LOUD WORDS ONLY HERE"), (4, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for rules in (quality_rules.RULES, quality_rules.RULES[::-1]):
        kept = quality_rules.apply_rules(df, rules=rules).where("failed_rule is null").collect()
        assert {r.doc_id for r in kept} == {1, 4}


def test_mix_meets_targets_and_repeats_no_word_more_than_twice(docs, texts, empty):
    mix = mixing.Mix(block_words=64, shard_slots=8)
    report = mixing.mix_report(docs, mix).collect()
    assert sorted(r.doc_id for r in report) == list(range(len(texts)))
    for size in {r.source_size for r in report}:
        own = [r for r in report if r.source_size == size]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5
    assert all(0 <= r.taken <= 2 * r.size for r in report)
    parts = Counter()
    for row in mixing.mix_sources(docs, mix).collect():
        assert row.text.strip() in (texts[row.doc_id] or "")
        parts[row.doc_id] += len(row.text.split())
    assert parts == Counter({r.doc_id: r.taken for r in report if r.taken})
    assert mixing.mix_report(empty, mix).count() == mixing.mix_sources(empty, mix).count() == 0


def test_near_duplicates(docs, texts, empty):
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert len(classes) == len(texts)
    expected = {i: i for i in range(len(texts))} | {31: 30, 35: 1, 36: 1}
    if len(texts[0].split()) > 60:
        expected[37] = 0
    assert classes == expected
    assert near_dedup.near_duplicate_classes(empty).count() == 0


def test_no_link_inside_a_large_group_is_lost(spark):
    rng = random.Random(11)
    base = prose(rng, 120).split()
    made = []
    for _ in range(90):  # made-up copies, most of them just above or below the wanted similarity
        words = list(base)
        for at in rng.sample(range(120), rng.randint(1, 5)):
            words[at] = prose(rng, 1) + "x"
        made.append(" ".join(words))
    bags = [Counter(zip(*(t.split()[i:] for i in range(5)))) for t in made]
    root = list(range(len(made)))
    for a in range(len(made)):
        for b in range(a):
            if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total():
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    df = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(df).collect()}
    assert 1 < len(set(root)) < len(made) and found == dict(enumerate(root))


def test_repeated_passages_match_brute_force(docs, texts, empty):
    first = {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k : k + 50]), i)
    for row in substring_dedup.remove_repeated_passages(docs).collect():
        words = (texts[row.doc_id] or "").split()
        gone = {k + j for k in range(len(words) - 49) if first[tuple(words[k : k + 50])] < row.doc_id for j in range(50)}
        assert row.text == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


def test_rows_without_a_key_stay_beside_repeated_passages(spark):
    passage = prose(random.Random(8), 80)
    rows = [(1, passage), (None, passage), (2, f"new {passage}"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = {(r.doc_id, r.text, r.n_removed) for r in substring_dedup.remove_repeated_passages(df).collect()}
    assert found == {(1, passage, 0), (None, passage, 0), (2, "new", 80), (None, "", 0)}


def test_items_are_found_inside_long_documents(spark, docs, texts, empty):
    long = texts[38].split()
    items = [(1, " ".join(long[4000:4030])), (2, " ".join(long[-60:]).upper()), (3, "not in any document at all"), (4, None), (5, "too short")]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_contained_items(docs, items, group=2)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(38, 1), (38, 2)}
    assert decontamination.find_contained_items(empty, items).count() == 0
    assert decontamination.find_contained_items(docs, items.limit(0)).count() == 0


def test_an_item_of_five_words_is_found_wherever_it_stands(spark):
    rng = random.Random(4)
    rows = [(i, f"{prose(rng, 12)} one two three four five {prose(rng, 12)}") for i in range(1500)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, "One two three four five")], "item_id long, text string")
    assert decontamination.find_contained_items(df, items).count() == 1500


def test_personal_data_spans(spark):
    # All addresses and numbers are made up for the test.
    text = "mail a.b@c.example.org, 10.0.0.300 10.1.2.3 card 4539 1488 0343 6467 call +1 (555) 123-4567 x@y"
    df = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    rows = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.spans] for r in personal_data.find_personal_data(df).collect()}
    assert rows == {1: [("email", "a.b@c.example.org"), ("ip", "10.1.2.3"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (555) 123-4567")], 2: [], 3: []}


def test_pages_follow_their_host(spark):
    page = "<html><body><div class='menu'><a href=x>Home</a></div><div class='c-{}'><h1>Title</h1><p>Some &amp; text<br>more <b>bo</b>ld.</div><footer>f</footer>"
    rows = [(i, "http://www.h.example/1", page.format(i)) for i in range(3)] + [(3, None, None), (4, "x", "plain")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_extraction.extract_main_text(df).collect()}
    assert found == {0: "Title Some & text more bold.", 1: found[0], 2: found[0], 3: "", 4: "plain"}


def test_an_article_spread_over_containers_is_whole():
    lead, text = "A lead that says in one sentence what this is about.", "Then comes the long body of the text. " * 30
    page = f"<body><div class=menu>Home</div><div class=post><h1>Title</h1><div class=lead>{lead}</div><div class=body><p>{text}</div></div><div>(c) Us</div>"
    (path,) = html_extraction.container_scores(html_extraction.text_blocks(page))
    assert path == "html>body>div.post"
    assert html_extraction.main_text(page, [path]) == f"Title {lead} {text.strip()}"


def test_names_inside_an_article_do_not_make_furniture():
    inner = "<div class='article-header'><h1>Title</h1></div><svg class=i viewBox='0 0 1 1'/><h2 id='related-work'>Related</h2><section id='social-effects'><p>Effects.</p></section>"
    for page in (f"<article>{inner}<div class='share'>Tell</div></article><svg><text>x</text></svg>", f"<div class=text>{inner}</div><div class='site-header'>Us</div>"):
        assert html_extraction.main_text(page, []) == "Title Related Effects."


def test_furniture_inside_an_article_goes():
    names = ["comments-area", "comment-list", "related-posts", "ad-slot", "newsletter-signup", "cookie-notice", "share-buttons"]
    asides = "".join(f'<div class="{n}"><p>Not this</p></div>' for n in names) + '<section id="comments"><p>Nor this</p></section>'
    kept = '<section id="social-effects"><h2 id="related-work">Related</h2><p class="notice-period">Text.</p></section>'
    assert html_extraction.main_text(f"<article><h1>Title</h1>{asides}{kept}</article>", []) == "Title Related Text."


def test_broken_pages_take_linear_time():
    start = time.monotonic()
    page = "<article><p>Some text" + "<font>" * 50_000 + "<b>x</i></font><p>y" * 5_000 + "</article>"
    assert html_extraction.main_text(page, []).startswith("Some text")
    assert deobfuscation._DISGUISED.findall("(" * 50_000 + " ") == []
    assert time.monotonic() - start < 5


def test_pages_without_a_host_do_not_vote_together(spark):
    one, other = "<div class='a'>{0}</div><div class='b'>{1}</div>", "word " * 60
    rows = [(i, None, one.format(other, "short text here")) for i in range(5)] + [(9, None, one.format("menu line", other))]
    found = html_extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found}[9] == other.strip()


def test_disguised_words_are_restored(spark):
    df = spark.createDataFrame([("the stupid idiot met a loser " * 50,), (None,)], "text string")
    restorer = Restorer(letter_counts(df))
    assert [restorer.word(w) for w in ("1d1ot", "i d i o t", "stuuuupid", "l0$er")] == ["idiot", "idiot", "stupid", "loser"]


def test_words_disguised_at_their_end_are_restored(spark):
    df = spark.createDataFrame([("the stupid idiot is a pain in the ass and a fool as all that " * 50,)], "text string")
    restored = Restorer(letter_counts(df)).texts(pa.array(["the idio7, a$$ and foo1 that*** well-the!! stupid!"]))
    assert restored.to_pylist() == ["the idiot, ass and fool that well-the stupid"]


def test_classifiers_learn_and_score_every_row(spark, empty):
    rng = random.Random(5)
    rows = [(i, prose(rng, 40) + (" you utter clown" if i % 3 == 0 else "")) for i in range(240)] + [(240, None), (241, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(160)] + [(None, 1), (161, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(df, labels).collect()}
    assert len(scores) == 242 and all(0 <= s <= 1 for s in scores.values())
    assert min(scores[i] for i in range(162, 240, 3)) > max(scores[i] for i in range(160, 240) if i % 3)
    other = labels.withColumnRenamed("toxic", "quality")
    assert quality_classifier.score_quality(df, other).count() == 242
    assert quality_classifier.score_quality(empty, other.limit(0)).count() == 0
