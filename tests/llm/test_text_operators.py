"""Operators on texts against plain versions, round trips and held-out rows; all texts are made up."""

from __future__ import annotations

import os
import random
import time
import zlib

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from aerowx.llm import (
    chat_format,
    decontamination,
    fingerprints,
    html_text,
    jobs,
    language_id,
    line_dedup,
    quality,
    sentencepiece_codec,
    simhash,
    url_rules,
)
from aerowx.llm.components import connected_components

ODD_TEXTS = [None, "", " \n\t ", "one", "Été ÉTÉ 漢字 \U0001f600", "a b c d e " * 4000, "twice", "twice"]


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Odd texts with repeated rows and columns whose names the operators use themselves."""
    rows = [(i, t, "en", 1.0, "x", 7) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(
        rows + rows[-1:], "doc_id long, text string, lang string, score double, fingerprint string, removed_lines int"
    )


def test_components_reach_the_smallest_node(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(4, 4), (None, 3)]
    least = {n: n for pair in links if None not in pair for n in pair}
    for _ in least:
        for a, b in links[:-1]:
            least[a] = least[b] = min(least[a], least[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()
    assert {n: c for n, c in found} == {n: c for n, c in least.items() if n != c}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_links_every_close_pair(spark):
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**63, 900, dtype=np.uint64)
    for k in range(300):  # close copies, many of them around one fingerprint
        prints[k + 600] = prints[0 if k % 2 else k] ^ np.uint64(sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 5), False)))
    prints = np.unique(prints)
    ids = rng.permutation(len(prints))
    close = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    least = ids.copy()
    for _ in ids:
        lower = np.where(close, least[None], len(ids)).min(axis=1)
        if (lower == least).all():
            break
        least = lower
    rows = spark.createDataFrame(list(zip(ids.tolist(), prints.view(np.int64).tolist())), "id long, print long")
    found = dict(connected_components(simhash.close_pairs(rows, 4, shard_rows=40)).collect())
    assert all(found.get(i, i) == c for i, c in zip(ids.tolist(), least.tolist()))


def test_fingerprint_is_the_majority_of_shingle_hashes(spark, odd_documents):
    def plain(text):
        words = "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()
        runs = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = {r["doc_id"]: r for r in simhash.near_duplicates(odd_documents).collect()}
    assert all(found[i]["fingerprint"] == f"{plain(t):016x}" for i, t in enumerate(ODD_TEXTS))
    assert [found[i]["component_id"] for i in (0, 1, 2, 6, 7)] == [0, 0, 0, 6, 6]


def test_lines_keep_their_first_occurrence(spark):
    words = [f"word{n}" for n in range(60)]
    line, changed = " ".join(words), " ".join([*words[:30], "other", *words[31:]])
    texts = {1: f"Start here.\n{line}\nshort line", 2: f"{changed}\nshort line", 3: line.upper() + "!", 4: None, 5: ""}
    rows = [(i, t, 9) for i, t in texts.items()]
    found = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, line int")).collect()}
    assert {i: r["text"] for i, r in found.items()} == {1: texts[1], 2: "short line", 3: "", 4: None, 5: ""}
    assert found[2]["removed_lines"] == [0] and found[1]["removed_lines"] == [] and found[1]["line"] == 9


def test_long_lines_of_few_words_are_compared(spark):
    # Made up for the test: a Chinese sentence, its variant, a Thai one, a short heading and two long words.
    chinese, thai = "今天天气很好，我们一起去公园散步吧。", "วันนี้อากาศดีมากเราไปเดินเล่นกันเถอะ"
    words = "Donaudampfschifffahrtsgesellschaft Kraftfahrzeughaftpflichtversicherung"
    texts = [f"{chinese}\n{thai}\n公园散步吧\n{words}", f"{chinese.replace('公', '花')}\n{thai}\n公园散步吧\n{words}\nthree short words"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(documents).collect()}
    assert found == {0: texts[0], 1: "公园散步吧\nthree short words"}


def test_all_similar_lines_are_linked(spark):
    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rng = random.Random(11)
    lines = []
    for size in [5, 6, 9, 10, 14, 15, 25, 50] * 12:  # each line with a variant that has as many edits as are allowed, or one more
        line = [f"w{rng.randrange(400)}" for _ in range(size)]
        other = list(line)
        for place in rng.sample(range(size), size // 5 + rng.randrange(2)):
            other[place] = rng.choice(["new", f"{line[place]} new", "", "other"])
        lines += [line, " ".join(other).split()]
    lines = [x for x in lines if len(x) >= 5]
    links = [(i, j) for j, b in enumerate(lines) for i, a in enumerate(lines[:j]) if abs(len(a) - len(b)) <= 13 and 5 * edits(a, b) <= max(len(a), len(b))]
    least = list(range(len(lines)))
    for _ in lines:
        for i, j in links:
            least[i] = least[j] = min(least[i], least[j])
    documents = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id long, text string")
    found = {r["doc_id"] for r in line_dedup.drop_repeated_lines(documents).where("size(removed_lines) > 0").collect()}
    assert len(links) > 40 and found == {i for i, first in enumerate(least) if i != first}


def test_only_lines_that_can_have_a_similar_one_are_compared(spark, monkeypatch):
    """Unlike lines share words and a common pair of words; each tenth has a variant with as many edits as are allowed."""
    monkeypatch.setattr(line_dedup, "CHUNK_WORDS", 500)
    monkeypatch.setattr(line_dedup, "BUCKET_RUNS", 2000)
    rng, lines, alike = random.Random(5), [], set()
    for i in range(600):
        size = rng.choice([6, 8, 10, 13, 15, 20, 24, 40, 60])
        line = [rng.choice(["of the", *(f"w{rng.randrange(3000)}" for _ in range(5))]) for _ in range(size)]
        line = " ".join(line).split()
        lines.append(line)
        if i % 10 == 0:
            other = list(line)
            for place in rng.sample(range(len(line)), len(line) // 5):
                other[place] = f"new{i}"
            alike |= {len(lines) - 1, len(lines)}
            lines.append(other)
    documents = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id long, text string").repartition(4)
    sketched = line_dedup._sketched(documents, 5).withColumn("copies", F.lit(1).cast("long"))
    ids = {r["key"]: r["doc_id"] for r in sketched.collect()}
    left = {ids[r["key"]] for r in line_dedup._sifted(sketched, 0.8).collect()}
    assert alike <= left and len(left - alike) < 100


def test_very_many_variants_of_a_line_are_one_group(spark):
    """More variants than are compared pair by pair, each made from the one before, and as many unlike lines with their words."""
    rng = random.Random(6)
    line, rows = [f"w{n}" for n in range(30)], []
    for i in range(2 * line_dedup.CROWDED):
        line[rng.randrange(10, 30)] = f"v{i}"
        rows.append((i, " ".join(line)))
        rows.append((i + 1000, " ".join(line[:10] + [f"u{i}x{n}" for n in range(20)])))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"] for r in line_dedup.drop_repeated_lines(documents).where("size(removed_lines) > 0").collect()}
    assert found == set(range(1, 2 * line_dedup.CROWDED))


def test_sketches_estimate_and_merge(spark):
    a, b = [" ".join(f"w{n}" for n in range(*span)) for span in ((0, 900), (300, 1200))]
    row = spark.createDataFrame([(a, b, None, " ")], "a string, b string, c string, d string")
    sketch = lambda c: fingerprints.sketch(F.col(c))
    got = row.select(
        fingerprints.resemblance(sketch("a"), sketch("b")), fingerprints.containment(sketch("a"), sketch("b")),
        fingerprints.distinct_shingles(sketch("a")), fingerprints.resemblance(sketch("c"), sketch("d")), sketch("c"),
        fingerprints.merged(sketch("a"), sketch("b")) == fingerprints.sketch(F.lit(b + " " + a)),
    ).first()
    assert abs(got[0] - 596 / 1196) < 0.15 and abs(got[1] - 596 / 896) < 0.2 and abs(got[2] / 896 - 1) < 0.3
    assert got[3] == 1.0 and got[4] == []
    parts = row.select(F.lit(1).alias("k"), sketch("a").alias("sketch")).union(row.select(F.lit(1), sketch("b")))
    whole = row.select(fingerprints.merged(sketch("a"), sketch("b"))).first()[0]
    assert fingerprints.merge_parts(parts, ["k"]).first()["sketch"] == whole


def test_urls_take_the_longest_site_rule(spark):
    urls = {
        "http://www.Example.com/en/a?x": ("www.example.com/en/", "allow"), "http://blog.example.com/en/": ("example.com/en/", "block"),
        "http://shop.com/x": ("com/", "allow"), "ftp://a.net/es/q": ("net/es/", "block"), "http://a.net/de": (None, "allow"),
        "http://casino.org/": (None, "block"), "http://casinos.org/": (None, "allow"), "nothing": (None, "allow"), None: (None, "allow"),
        "http://a.org/Casino/": (None, "block"), "http://a.org/x/FREE-Bets": (None, "block"), "http://example.com/EN/": ("com/", "allow"),
    }
    rules = jobs.SITE_RULES + [url_rules.phrase_rule(p) for p in url_rules.UNWANTED]
    pages = spark.createDataFrame([(u, "x") for u in urls] * 2, "url string, rule string")
    found = url_rules.judge(pages, rules).collect()
    assert len(found) == 2 * len(urls) and all((r["rule"], r["verdict"]) == urls[r["url"]] for r in found)


def test_conversations_read_back(spark):
    turns = [
        (1, 2, "assistant", "b|\\p"), (1, 1, "user", "<|done|>\n\\b"), (1, 3, "assistant", None), (1, 4, "us|er", "end<"),
        (None, 1, None, "<|and|>"), (None, 1, None, "<|and|>"),
    ]
    made = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = {
        r[0]: ([tuple(t) for t in r[1]], r[2], r[3].count("<|turn "))
        for r in made.select("conv_id", chat_format.read_turns(F.col("formatted")), chat_format.learned_text(F.col("segments")), "formatted").collect()
    }
    assert found[1] == ([("user", "<|done|>\n\\b"), ("assistant", "b|\\p"), ("assistant", ""), ("us|er", "end<")], "b|\\p", 3)
    assert found[None] == ([("", "<|and|>")] * 2, "", 1)


def test_reworded_questions_are_found(spark):
    item = "Then Anna Smith bought 12 apples for 30 dollars and gave 12 to her friend Bob in the park."
    texts = {
        1: f"Before. {item} After.", 2: item.replace("12", "7").replace("Anna", "Carla"), 3: item.replace("12 apples", "9 apples"),
        4: None, 5: "", 6: "Then Anna Smith bought apples.",
    }
    documents = spark.createDataFrame([(i, t, 0) for i, t in texts.items()] * 2, "doc_id long, text string, hash int")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["verbatim"] for r in decontamination.contaminated(documents, benchmark).collect()}
    assert found == {(1, 1): True, (2, 1): False}


def test_each_variant_of_a_question_counts(spark):
    item = "a pen costs 3 dollars and a book of the same shop costs 5 dollars and a bag is free so how much is all of it"
    first, second = item.replace("3", "4").replace("5", "8"), item.replace("3", "6").replace("5", "9")
    longer = second.replace("same shop", "same old shop")
    texts = {1: first, 2: f"{first}. {second}", 3: f"{first}. {longer}", 4: "a pen costs 4 dollars and a bag", 5: f"{longer}. {longer.replace('6', '7')}"}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontamination.contaminated(documents, benchmark).collect()
    assert {(r["doc_id"], r["verbatim"]) for r in found} == {(1, False), (2, False), (3, False), (5, False)} and len(found) == 4


def test_short_items_are_found_word_for_word(spark):
    items = {1: "Capital of Peru?", 2: "Compute 12 + 7", 3: "Yes"}
    texts = {1: "Quiz. What is the capital of Peru? Lima.", 2: "First compute 12 + 7 by hand.", 3: "Compute 13 + 7, yes.", 4: "The capital", 5: None, 6: "yes"}
    documents = spark.createDataFrame([(i, t, 1) for i, t in texts.items()] * 2, "doc_id long, text string, size int")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = sorted((r["doc_id"], r["item_id"], r["verbatim"]) for r in decontamination.contaminated(documents, benchmark).collect())
    assert found == [(1, 1, True), (2, 2, True), (6, 3, True)]
    assert decontamination.contaminated(documents.limit(0), benchmark).count() == 0 == decontamination.contaminated(documents, benchmark.limit(0)).count()


def test_names_that_begin_sentences_may_change(spark):
    item = "Tom has 5 apples and 3 pears. Tom eats 2 apples. How many pieces of fruit does Tom have left?"
    once = "Anna walks 4 miles to school. Anna walks home again by the same way. How many miles is that?"
    texts = {1: item.replace("Tom", "Ben"), 2: item, 3: once.replace("Anna", "Carla")}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, once)], "item_id long, text string")
    found = sorted((r["doc_id"], r["item_id"], r["verbatim"]) for r in decontamination.contaminated(documents, benchmark).collect())
    assert found == [(1, 1, False), (2, 1, True), (3, 2, False)]


def test_pieces_equal_the_library_and_read_back(spark, odd_documents):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = [*filter(None, ODD_TEXTS), "  two  spaces ", "\r\n\x00", "<s> <0x0A>", "....,,,, ----", "x" * 300]
    codec = sentencepiece_codec.Codec(model)
    assert [i.tolist() for i in codec.encode(texts)] == library.encode(texts)
    rows = sentencepiece_codec.decode(sentencepiece_codec.encode(odd_documents, model), model).collect()
    assert all(r["decoded"] == r["text"] for r in rows) and len(rows) == len(ODD_TEXTS) + 1


def test_main_text_of_pages(spark):
    page = """<body><header><h1>Site</h1></header><ul class="menu"><li>Home</ul><script>"</p>"</script>
      <div><h2>Title &amp; more</h2><p>First&nbsp;paragraph,<br>long <b>enough</b> to count.<p>Second one.</div>
      <div class="comments"><p>A reader wrote this.</p></div><footer>Imprint</footer><foo"""
    rows = [(1, page, "old"), (2, None, ""), (3, "", ""), (4, "no markup", ""), (5, "<div>" * 2000 + "deep", "")]
    found = {r["id"]: r["text"] for r in html_text.extract(spark.createDataFrame(rows, "id int, html string, text string")).collect()}
    assert found == {1: "Title & more\nFirst paragraph, long enough to count.\nSecond one.", 2: "", 3: "", 4: "no markup", 5: "deep"}


def test_articles_in_containers_with_boilerplate_names():
    article = "<h2>Title</h2><p>First paragraph, long enough to count.</p><p>Second one, which is about as long.</p>"
    text = "Title\nFirst paragraph, long enough to count.\nSecond one, which is about as long."
    menu, comments = '<ul class="menu"><li>Home</li></ul>', f'<div class="comments">{"<p>A reader wrote this.</p>" * 20}</div>'
    assert html_text.main_text(f'<body>{menu}<div class="content no-sidebar"><article>{article}</article></div></body>') == text
    assert html_text.main_text(f"<body><form>{menu}<div>{article}</div></form></body>") == text
    assert html_text.main_text(f'<body><div class="ad">Buy<article>{article}</article></body>') == text
    assert html_text.main_text(f"<body><div>{article}</div>{comments}</body>") == text
    assert html_text.main_text(f'<body><div class="has-comments"><div>{article}</div></div></body>') == text


def test_text_after_empty_drawings_and_deep_pages():
    page = "<body><article><p>One text.<svg/></p><p>After it.</p><svg><text>no</text></svg><p>End.</p></article></body>"
    assert html_text.main_text(page) == "One text.\nAfter it.\nEnd."
    started = time.process_time()
    assert html_text.main_text("<h2>" * 40_000 + "deep") == "deep" and html_text.main_text("<a" * 40_000) == ""
    assert time.process_time() - started < 10  # minutes, if the time grew with the square of the page


def test_languages_of_few_different_texts_are_learned(spark):
    # Made up for the test: each language has one text in very many copies.
    texts = {"en": "the house is on the hill", "de": "das Haus steht auf dem Hügel", "fr": "la maison est sur la colline", "es": "la casa está en la colina"}
    copies = spark.range(3000).select(F.explode(F.create_map(*(F.lit(x) for pair in texts.items() for x in pair))).alias("lang", "text"))
    model = language_id.fit(copies)
    odd = ["½", "² ①", "", None, "12 _ 3"]
    rows = spark.createDataFrame([(t, 1.0, "old") for t in [*texts.values(), *odd]], "text string, score double, lang_pred string")
    found = language_id.identify(rows, model).select("lang_pred", "score").collect()
    assert [r["lang_pred"] for r in found] == [*texts, *["und"] * len(odd)]


def test_quality_and_language_on_held_out_documents(spark, sf001, odd_documents):
    tables = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    scored = jobs.document_quality(spark, sf001).join(tables[1], "doc_id").where("held_out").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in scored]) > 0.95
    named = jobs.document_languages(spark, sf001).join(tables[0].select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in named]) > 0.97
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2 for r in named)
    assert quality.fit(tables[0].join(tables[1], "doc_id").limit(0)) is None and language_id.fit(tables[0].limit(0)) is None
    assert {r["score"] for r in quality.score(odd_documents, None).collect()} == {1.0}
    assert {r["lang_pred"] for r in language_id.identify(odd_documents, None).collect()} == {"und"}
