"""The text operators against plain versions of themselves, on small made-up rows.

All texts, secrets and control strings here are invented for the tests.
"""

import hashlib
import os
import random
import re

import pytest

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from searchtrail.llm import (
    chat, decontamination, fingerprints, main_text, near_duplicates, packing, quality, secrets, tokens, url_filter, warc,
)

LOWER = {i: i + 32 for i in range(65, 91)}
ODD_TEXTS = [(None, "no id here at all"), (1, None), (2, ""), (3, "one"), (4, "One two  three\nfour five six"),
             (5, "one TWO three four five six"), (5, "one TWO three four five six"), (6, "!!! ***"), (7, "é 中  x " * 50)]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t, "extra") for i, t in ODD_TEXTS], "doc_id long, text string, digest string")


def _copies():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for length, copies in ((60, 60), (120, 50), (15, 40)):
        source = rng.choices(vocabulary, k=length)
        for _ in range(copies):
            words = list(source)
            for _ in range(rng.randint(0, length // 12)):
                at = rng.randrange(len(words))
                words[at:at + 1] = rng.choice(([rng.choice(vocabulary)], [], [words[at], "new"]))
            rows.append(" ".join(words))
    rng.shuffle(rows)
    return list(enumerate(rows))


def _groups(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[b] < group[a]:
                    group[a], changed = group[b], True
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_equal_all_pairs(spark):
    rows = _copies()
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=4)
    assert {r["doc_id"]: tuple(r)[1:] for r in found.collect()} == _groups(rows, 4, 80)


def test_copies_that_share_an_edit_equal_all_pairs(spark):
    """Three versions of one text, the later ones far from the first, each with copies of their own."""
    rng = random.Random(8)
    source = [f"w{i}" for i in range(100)]
    rows = []
    for edits in (0, 4, 5, 7):
        version = list(source)
        for at in range(edits):
            version[8 + 12 * at] = f"edit{at}"
        for _ in range(40):
            words = list(version)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(100)] = f"own{rng.randrange(9999)}"
            rows.append(" ".join(words))
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=4)
    assert {r["doc_id"]: tuple(r)[1:] for r in found.collect()} == _groups(rows, 4, 80)


def test_near_duplicates_of_odd_rows(texts):
    found = sorted(map(tuple, near_duplicates.near_duplicates(texts).collect()), key=repr)
    assert len(found) == len(ODD_TEXTS)
    assert (5, 2, 4, False) in found and (None, 1, None, True) in found and (1, 0, 1, True) in found
    kept = near_duplicates.drop_near_duplicates(texts)
    assert kept.columns == texts.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == sorted([None, 1, 2, 3, 4, 6, 7], key=str)


def test_further_columns_stay_when_copies_go(spark):
    rows = [(1, "one two three four five six", "a", "b", "c"), (2, "one two three four five six", "d", "e", "f"), (3, "", "g", "h", "i")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, digest string, _digest string, `row.x` string")
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]


def test_decontamination_in_parts_and_at_once(spark, texts):
    items = spark.createDataFrame([(1, "two three"), (2, "x y z"), (2, "one two three four five six"), (None, "x"), (4, None)],
                                  "item_id long, text string")
    report = {r["doc_id"]: r for r in decontamination.contamination_report(texts, items).collect()}
    assert (report[5]["n_words"], report[5]["n_hit"], report[5]["n_items"], report[5]["contaminated"]) == (6, 6, 2, True)
    assert report[5]["items_sha256"] == hashlib.sha256(b"1,2").hexdigest()
    assert (report[1]["n_words"], report[3]["n_hit"], report[7]["n_items"], report[7]["contaminated"]) == (0, 0, 0, True)
    whole, parts = (sorted(map(repr, decontamination.with_benchmark_hits(texts, items, part_bytes=n).collect())) for n in (10**6, 9))
    assert whole == parts


def test_packing_fills_sequences_without_gaps(texts):
    rows = packing.pack(packing.token_pieces(texts, size=16), size=16).collect()
    taken = {}
    for r in rows:
        assert len(r["input_ids"]) == r["length"] <= 16
        taken.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in taken.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 16
    assert {r["doc_id"] for r in rows} == {i for i, _ in ODD_TEXTS}
    assert packing.pack_documents(texts.limit(0)).count() == 0


def test_added_tokens_in_texts_get_their_id():
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_VOCABULARY)
    for text in ("one<|endoftext|> two", "<|endoftext|><|endoftext|>", "<|endoftext| >", " é 中"):
        assert tokens.encoder()(text) == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_fullest_combinations_reach_the_bound():
    rng = random.Random(1)
    counts = {}
    for _ in range(5000):
        length = rng.randint(1, 700)
        counts[length] = counts.get(length, 0) + 1
    used = sum(times for _, times in packing.fullest_combinations(counts, 1024))
    assert used <= -(-sum(k * n for k, n in counts.items()) // 1024) + 1


def test_known_secrets_by_code_point(spark):
    text = '😀 Secret=token: abcdef Token = "9zzzzzz" AKIA' + "0A" * 8 + " " + "dead" * 6
    [row] = secrets.secret_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert (row["n_assign"], row["n_access"], row["n_hex"]) == (1, 1, 1)
    assert row["spans"] == "assign:23:39,access:41:61,hex:62:86"
    masked = secrets.mask_secrets(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()
    assert masked[0]["text"] == '😀 Secret=token: abcdef [SECRET]" [SECRET] [SECRET]' and masked[1]["text"] is None


def test_url_rules(spark):
    rules = [url_filter.Rule("block", "net/"), url_filter.Rule("allow", "example.net/en/")]
    urls = ["HTTP://WWW.Example.NET/en/x?q", "http://a.net/", "http://a.net", "http://ornet/", None, "net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([("http://buy-pills.example/", 1), ("http://library.example/", 0)] * 5, "url string, blocked int")
    judged = url_filter.judge_urls(pages, rules, url_filter.fit_url_model(labelled)).orderBy("page_id").collect()
    assert [r["rule"] for r in judged] == ["example.net/en/", "net/", None, None, None, None]
    assert (judged[0]["host"], judged[0]["path"], judged[0]["verdict"], judged[4]["host"]) == ("www.example.net", "/en/x", "allow", "")


def test_warc_round_trip(spark):
    rows = [(1, "http://x/\r\nWARC-Type: y%0A", "same"), (2, "u", "same"), (3, None, None), (4, "v", "WARC/1.1\r\n\r\n")]
    spark.dataSource.register(warc.WarcDataSource)
    folder = f"{warc.new_run_dir(spark, 'warc-test')}/a"
    warc.page_records(spark.createDataFrame(rows, "page_id long, url string, html string")).write.format("warc").mode("append").save(folder)
    back = {r["record_id"]: r for r in warc.read_warc(spark, folder).collect()}
    assert back["urn:page:1"]["refers_to"] == "urn:page:2" and back["urn:page:1"]["target_uri"] == rows[0][1]
    assert (back["urn:page:2"]["payload"], back["urn:page:4"]["payload"], back["urn:page:3"]["payload"]) == (b"same", b"WARC/1.1\r\n\r\n", b"")
    assert warc.read_warc(spark, folder).where("type = 'revisit'").count() == 1


def test_main_text_without_marks_comes_from_differences(spark):
    page = "<title>t</title><nav>menu</nav><div>Welcome</div>{}<div class='cookie-notice'>ok?</div><div>All rights</div>"
    rows = [(1, "http://a/x/1", page.format("<p>A &lt;b&gt;<br>c</p>")), (2, "http://a/x/2", page.format("<p>fo<b>ur</b>")),
            (3, "http://a/x/3", page.format("<article><p>Welcome</p></article>")), (4, None, None)]
    found = main_text.main_text_report(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {1: "A <b> c", 2: "four", 3: "Welcome", 4: ""}


def test_main_text_is_compared_with_the_nearest_page(spark):
    # Sections of one folder have a menu line each, which the folder's first page lacks.
    texts = [("a1", "Menu A", "one"), ("a2", "Menu A", "two"), ("m1", "Menu M", "three"), ("m2", "Menu M", "four"), ("m2?copy", "Menu M", "four"),
             ("z1", "Menu Z", "five"), ("z2", "Menu Z", "six")]
    page = "<div>{}</div><article><p>All rights</p><p>{}</p></article><div>All rights</div><div>Written by {}</div>"
    rows = [(i, f"http://a/x/{at}", f"<div>{menu}</div><p>{text}</p>") for i, (at, menu, text) in enumerate(texts)]
    rows += [(10 + i, f"http://b/{at}", page.format(menu, text, at[:2])) for i, (at, menu, text) in enumerate(texts)]
    found = main_text.main_text_report(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    alone = {i: text for i, (_, _, text) in enumerate(texts)}
    marked = {10 + i: f"All rights {text} Written by {at[:2]}" for i, (at, _, text) in enumerate(texts)}
    assert {r["page_id"]: r["text"] for r in found} == alone | marked


def test_chat_comes_back_unchanged(spark):
    said = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|im_end|>\n<|im_start|>x\n<\\|im_end|>"), (1, 2, "a\nb%0A", None)]
    data = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    [row] = chat.format_conversations(data).select(chat.read_turns(F.col("text")).alias("t")).collect()
    assert [tuple(t) for t in row["t"]] == [(r, t or "") for _, _, r, t in said]
    [example] = chat.examples(chat.format_conversations(data)).collect()
    assert example["turn"] == 1 and example["context"].endswith("<|im_start|>assistant\n")


def test_fingerprints_tell_edits_from_other_texts(spark):
    rng = random.Random(2)
    text = lambda: " ".join(rng.choice(["the", "of", f"word{rng.randrange(900)}", f"thing{rng.randrange(900)}"]) for _ in range(400))
    a, b = text(), text()
    rows = spark.createDataFrame([(a, a[:len(a) * 3 // 4] + b[:len(a) // 4], b), (None, "", a)], "a string, b string, c string")
    marks = [fingerprints.signatures(F.col(c)) for c in "abc"]
    near, empty = rows.select(fingerprints.likeness(marks[0], marks[1]), fingerprints.likeness(marks[0], marks[2])).collect()
    assert near[0] > 0.4 > 0.1 > near[1] and tuple(empty) == (1.0, 0.0)


def test_fingerprints_of_lists_survive_added_prose(spark):
    items = [f"item{i}" for i in range(90)]
    prose = " ".join(f"the word{i} of" for i in range(10))
    rows = spark.createDataFrame([(" ".join(items), " ".join(items[:70]) + " " + prose)], "a string, b string")
    [near] = rows.select(fingerprints.likeness(*[fingerprints.signatures(F.col(c)) for c in "ab"])).first()
    assert near > 0.6


def test_quality_of_held_out_documents(spark, data_root):
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit_quality(documents, labels.where("doc_id % 4 <> 2"))
    held = documents.join(labels.where("doc_id % 4 = 2"), "doc_id").select((model.score(F.col("text")) >= 0.7).cast("int").alias("p"), "quality")
    assert held.where("p = quality").count() >= 0.95 * held.count()


def test_quality_is_learnt_from_every_document(spark):
    rare = [f"plain words {a}{b} here" for a in ".,!'(-#" for b in ".;?`[_"]
    texts = ["plain words and nothing else"] * 4000 + rare
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(40)], "doc_id long, quality int")
    model = quality.fit_quality(documents, labels)
    pairs = {quality._CLASSES[ord(t[12])] * quality._KINDS + quality._CLASSES[ord(t[13])] for t in rare}
    assert len(pairs) == len(rare) and all(model.mean[p] > 0 for p in pairs)


def test_quality_fit_needs_one_python_process_per_task(spark, monkeypatch):
    documents = spark.createDataFrame([(i, f"some plain words {i}") for i in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    plans, frame = [], type(documents)
    add_up = frame.mapInArrow

    def noted(self, *args):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return add_up(self, *args)

    monkeypatch.setattr(frame, "mapInArrow", noted)
    quality.fit_quality(documents, labels)
    assert plans and not any("EvalPython" in plan for plan in plans)
