"""Language, cleaning, surrogates, mixing, archives and quotations on small rows made up for the tests."""

from __future__ import annotations

import re
import textwrap

from pyspark.sql import functions as F

import corpus_pipeline
from keyflow.llm import langid, line_cleaning, mixing, quotations, surrogates, warc


def test_languages_of_unseen_texts(spark):
    said = {"en": "the rain falls on the old tin roof and the wolf sleeps", "de": "der regen fällt auf das alte dach und der wolf schläft"}
    rows = [(i, " ".join(sorted(said[x].split(), key=lambda w: hash((w, i)))), x) for i, x in enumerate(["en", "de"] * 30)]
    model = langid.train(spark.createDataFrame([*rows, (99, None, "en"), (98, "x", None)], "doc_id long, text string, lang string"))
    texts = [(1, "the old wolf"), (2, "Das alte Dach"), (3, None), (4, "12 !?"), (5, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").select(F.struct("doc_id").alias("row"), "text")
    found = {r.row.doc_id: (r.lang_pred, r.rejected) for r in langid.identify(docs, model).collect()}
    assert found == {1: ("en", False), 2: ("de", False), 3: ("und", True), 4: ("und", True), 5: ("und", True)}


def test_no_text_is_rejected_without_labels(spark):
    docs = spark.createDataFrame([(1, "the old wolf", None), (2, "12 !?", None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "").collect()
    assert [r.doc_id for r in kept] == [1]


def test_every_language_is_learned_whatever_the_length_of_its_texts(spark):
    said = {"en": "the rain falls on the old tin roof ", "de": "der regen fällt auf das alte dach "}
    # Each text alone exceeds the sample.
    rows = [(i, f"{said[lang]}{i} " * 40, lang) for lang in said for i in range(3)] + [(i, f"la lluvia {i} cae " * 40, f"l{i}") for i in range(20)]
    model = langid.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_chars=100)
    assert model.languages == sorted({lang for *_, lang in rows})


def test_lines_without_prose_go(spark):
    prose = "The wolf that sleeps under the old tin roof hears rain all night long."
    texts = [(1, f"Home | News | About | Contact\n{prose}\n\n{prose}"), (2, "Home | News | Shop | Help | Contact | Search | Jobs"), (3, None), (4, "a b c d e " * 9)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").select(F.struct("doc_id").alias("row"), "text")
    found = {r.row.doc_id: r for r in line_cleaning.clean_lines(docs).collect()}
    assert found[1].clean_text == f"{prose}\n\n{prose}" and found[1].n_dup_lines == 1 and found[1].n_repeat_words == 28
    assert not found[2].kept and found[3].n_words == 0 and found[3].base_failed and found[4].n_repeat_words == 45


def test_prose_with_marks_or_wrapped_lines_stays(spark):
    quotes = "Le loup « dort » sous le vieux toit et la pluie « tombe » toute la nuit sur la ville."
    dots = "La col·lecció del museu i la il·lustració del llibre són a la mateixa sala."
    long_words = "Internationally recognised meteorologists unanimously characterised yesterday's extraordinary precipitation "
    wrapped = [textwrap.fill(long_words * 4 + "as unprecedented.", width) for width in (60, 66, 72)]
    listed = "Home\nLatest news\nAbout the museum\nContact"
    menu = "About us | Opening hours and tickets | Contact the museum | Jobs and internships"
    texts = [quotes, dots, *wrapped, f"{menu}\n{wrapped[2]}\n\n{listed}\n{dots}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select(F.struct("doc_id").alias("row"), "text")
    found = {r.row.doc_id: r.clean_text for r in line_cleaning.clean_lines(docs).collect()}
    assert [found[i] for i in range(5)] == texts[:5] and found[5] == f"{wrapped[2]}\n\n{dots}"


def test_surrogates_are_consistent_distinct_and_in_format(spark):
    # Invented people and numbers.
    texts = [(i, f"Mr. John Wolf{'abcdefghij'[i % 10]} <j{i}@corp.test> at 10.0.{i}.7, +1 (984) 555-{1000 + i}") for i in range(300)]
    texts += [(300, "j7@CORP.test and 984-555-1007"), (301, None), (302, "version 1.2.3 of 2024")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").select(F.struct("doc_id").alias("row"), "text")
    safe = {r.row.doc_id: r.safe_text for r in surrogates.replace_entities(docs, "k").collect()}
    mails = [re.search(r"<(\S+)>", safe[i])[1] for i in range(300)]
    numbers = [re.search(r"\+1 \((\d{3})\) (\d{3}-\d{4})$", safe[i]).groups() for i in range(300)]
    assert len(set(mails)) == len(set(numbers)) == 300 and not any("corp" in x for x in mails)
    assert safe[300] == f"{mails[7]} and {'-'.join(numbers[7])}"
    assert safe[301] is None and safe[302] == "version 1.2.3 of 2024"


def test_personal_data_is_found_in_any_surroundings(spark):
    # Invented people, addresses and credentials.
    texts = [f"https://news.test/out?id={'x7' * 50}&to=jane.roe@corp.test&ok", "请联系jane.roe@corp.test谢谢", f'token = "{"eyJh.bGci" * 60}"',
             "Yesterday Jennifer Brown called.", "Вчера Людмила Волкова звонила.", "写信给 张三@例子.中国 吧"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select(F.struct("doc_id").alias("row"), "text")
    found = {r.row.doc_id: r for r in surrogates.replace_entities(docs, "k").collect()}
    assert [found[i].entities for i in range(6)] == [1, 1, 1, 2, 2, 1]
    around = [(texts[0].split("jane")[0], "&ok"), ("请联系", "谢谢"), ('token = "', '"'), ("Yesterday ", " called."), ("Вчера ", " звонила."), ("写信给 ", " 吧")]
    for i, (before, after) in enumerate(around):
        assert found[i].safe_text.startswith(before) and found[i].safe_text.endswith(after)
        assert not re.search("jane|eyJh|Jennifer|Brown|Людмила|Волкова|张三", found[i].safe_text)


def test_targets_share_by_weight_up_to_their_limits(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 100), ("c", 1000), (None, 0)], "source string, source_size long")
    got = {r.source: round(r.target, 6) for r in mixing.source_targets(sizes).collect()}
    # 1800 words: a and b reach twice their size, c takes what is left.
    assert got == {"a": 200, "b": 200, "c": 1400, None: 0}


def test_copies_follow_the_rate(spark):
    rows = [(i, "big" if i % 3 else "small", "w " * 10) for i in range(3000)] + [(None, None, None)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    for r in plan.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 0.06 * r.target
    assert mixing.emit_copies(plan).count() == plan.agg(F.sum("copies")).first()[0]


def test_archives_round_trip(spark, tmp_path):
    page = "<p>rain</p>" * 20
    rows = [(4, "http://a", page), (2, "http://b", page), (2, "http://b", page), (7, None, "é\r\n\r\nx"), (8, "http://c", None), (None, "u", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifests = []
    for name in ("one", "two"):
        folder = (tmp_path / name).as_uri()
        manifest = warc.write_archives(pages.repartition(3 if name == "one" else 1), folder, file_bytes=300, shard_bytes=200)
        manifests.append(sorted(map(tuple, manifest.collect())))
        found = {(r.page_id, r.record_type, r.refers_to): (bytes(r.payload).decode(), r.payload_bytes) for r in warc.read_archives(manifest, folder).collect()}
        assert found == {
            (2, "response", None): (page, 220), (4, "revisit", 2): ("", 220), (7, "response", None): ("é\r\n\r\nx", 7),
            (8, "response", None): ("", 0), (None, "response", None): ("short", 5),
        }
    assert manifests[0] == manifests[1] and len(manifests[0]) > 1


def test_replies_find_what_they_quote(spark):
    # An invented thread: 3 answers 1 inside a longer message, 4 answers 3 and quotes two levels.
    rows = [(1, 1, "Is the roof dry?\nAsk Wolf."), (1, 2, "Unrelated."), (1, 3, "On Monday, Kim wrote:\n> is the  roof DRY\n\nIt is."),
            (1, 4, ">> Is the roof dry?\n> It is.\nGood."), (1, 5, None), (2, 6, "> It is.\nWhich?")]
    got = {r.message: (r.root, r.depth, r.parent, r.text) for r in quotations.conversations(
        spark.createDataFrame(rows, "forum long, message long, text string")).collect()}
    assert got == {1: (1, 0, None, "Is the roof dry?\nAsk Wolf."), 2: (2, 0, None, "Unrelated."), 3: (1, 1, 1, "It is."),
                   4: (1, 2, 3, "Good."), 5: (5, 0, None, ""), 6: (6, 0, None, "Which?")}


def test_replies_follow_the_latest_message_with_a_passage(spark):
    # Two invented threads with the same answer; the last message also repeats what it quotes.
    rows = [(1, 5, "Merged, thanks."), (1, 800, "Is the roof dry?"), (1, 900, "> Is the roof dry?\nMerged, thanks."), (1, 901, "> Merged, thanks.\nMerged, thanks.")]
    got = {r.message: (r.root, r.parent) for r in quotations.conversations(
        spark.createDataFrame(rows, "forum long, message long, text string")).collect()}
    assert got == {5: (5, None), 800: (800, None), 900: (800, 800), 901: (800, 900)}
