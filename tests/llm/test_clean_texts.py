"""Clean texts that corpus operators leave alone, and the personal data and quotations they find.

All people, credentials, numbers and messages are made up for the tests.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from keyflow.llm import line_cleaning, quotations, surrogates

TEXTS = "doc_id long, text string, entities string, surrogates int"


def _rows(spark, texts):
    """Texts with other columns whose names clash with those of the operators."""
    table = spark.createDataFrame([(i, text, "own", 1) for i, text in enumerate(texts)], TEXTS)
    return table.select(F.struct("*").alias("row"), "text")


def _safe(spark, texts):
    return {r.row.doc_id: r for r in surrogates.replace_entities(_rows(spark, texts), "k").collect()}


def test_places_and_institutions_are_no_people(spark):
    texts = ["Charlotte Airport reopened.", "Meet at Victoria Station or the San Diego Zoo.", "The Christian Church of St. Martin Square.",
             "Charlotte Douglas International Airport", "Version 10 of 2024-05-06 costs 1200 5000.", "The password: required, at least 12 letters.", "", None]
    found = _safe(spark, texts)
    assert {i: r.safe_text for i, r in found.items()} == dict(enumerate(texts))
    assert all(r.entities == 0 and r.row.entities == "own" for r in found.values())


@pytest.mark.parametrize("text, private, form", [
    ("Then Priyanka Chandar spoke.", "Priyanka|Chandar", r"Then \p{Lu}\p{L}+ \p{Lu}\p{L}+ spoke\."),
    ("Ask Wei Zhangwu about it.", "Wei|Zhangwu", r"Ask \p{Lu}\p{L}+ \p{Lu}\p{L}+ about it\."),
    ("Card 3700 123456 78901 is lost", "3700|123456|78901", r"Card \d{4} \d{6} \d{5} is lost"),
    ("Call 020 7946 0958 now", "7946|0958", r"Call 0\d{2} \d{4} \d{4} now"),
    ("url?password=hunter2secret&x=1", "hunter2", r"url\?password=[a-z]{6}\d[a-z]{6}&x=1"),
    ("пишите иван@почта.рф сегодня", "иван|почта", r"пишите [а-я]{4}@[а-я]+\.[а-я]+ сегодня"),
])
def test_surrogates_keep_format_and_script(spark, text, private, form):
    safe = _safe(spark, [text])[0].safe_text
    assert not re.search(private, safe)
    assert spark.createDataFrame([(safe,)], "safe string").where(F.col("safe").rlike(f"^{form}$")).count() == 1, safe


def test_a_number_is_the_same_at_home_and_abroad(spark):
    found = _safe(spark, ["020 7946 0958", "+44 20 7946 0958"])
    assert found[0].safe_text[1:] == found[1].safe_text[4:]


def test_surrogates_of_no_texts(spark):
    assert surrogates.replace_entities(_rows(spark, ["x"]).where("false"), "k").count() == 0


def test_only_texts_with_entities_move_to_their_surrogates(spark):
    texts = ["Mail jane.roe@corp.test now.", None, "", "Nothing to hide.", "Nothing to hide.", "Mail jane.roe@corp.test now."]
    rows = _rows(spark, texts)
    done = surrogates.replace_entities(rows.union(rows), "k")
    plan = done._jdf.queryExecution().executedPlan().toString()
    assert "Union" in plan.split("Join")[0] and "Exchange" not in plan.split("Join")[0]
    found = sorted((r.row.doc_id, r.entities, r.safe_text) for r in done.collect())
    assert found[::2] == found[1::2] and [n for _, n, _ in found[::2]] == [1, 0, 0, 0, 0, 1]
    assert [text for *_, text in found[2:10:2]] == texts[1:5]
    assert found[0][2] == found[10][2] and re.fullmatch(r"Mail \S+@example\.\w+ now\.", found[0][2])


VERSES = """The rain came down on roofs of tin
And no one asked the grey wolf in,
He watched the lamps go out below
And laid his head upon the snow

The morning found the hillside bare,
A print or two, a tuft of hair,
The baker swore he heard him sing
And left the door ajar till spring."""
THAI = "ฝนตกลงบนหลังคาสังกะสีเก่าตลอดทั้งคืน และหมาป่าตัวหนึ่งก็นอนหลับอยู่ข้างใต้"
AMHARIC = "ዝናቡ ሌሊቱን ሙሉ በአሮጌው ጣሪያ ላይ ወረደ።"


def test_verse_and_scripts_with_other_endings_stay(spark):
    texts = [VERSES, "\n".join(THAI + " " + THAI[i:] for i in (0, 9, 20, 33)), "\n".join([AMHARIC, AMHARIC[5:], AMHARIC[9:]])]
    menu = ["Home page\nLatest news today\nAbout the museum\nContact the office\nJobs and internships\nOpening hours today",
            "Sign up for our newsletter.\nAll rights reserved, 2024.\nRead more about our cookies.\nClick here to log in."]
    found = {r.row.doc_id: r for r in line_cleaning.clean_lines(_rows(spark, texts + menu)).collect()}
    assert [found[i].clean_text for i in range(3)] == texts and all(found[i].kept_share == 1 for i in range(3)) and found[0].kept
    assert found[3].clean_text == found[4].clean_text == "" and not found[3].kept
    assert line_cleaning.clean_lines(_rows(spark, texts).where("false")).count() == 0


def _threads(spark, rows):
    found = quotations.conversations(spark.createDataFrame(rows, "forum long, message long, text string")).collect()
    return {r.message: (r.root, r.parent) for r in found}


def test_quotations_are_found_with_other_line_breaks(spark):
    rows = [(1, 1, "The old tin roof leaks when the rain comes from the west. Who can\nmend it before winter?"), (1, 2, "Nothing new."),
            (1, 3, "> The old tin roof leaks when the rain\n> comes from the west. Who can mend\n> it before winter?\nWolf can."),
            (1, 4, "> Wolf can.\n\nGood.")]
    assert _threads(spark, rows) == {1: (1, None), 2: (2, None), 3: (1, 1), 4: (1, 3)}


def test_inner_quotations_count_where_no_outer_one_is_known(spark):
    rows = [(1, 1, "Is the roof dry?"), (1, 2, "Other matters."), (1, 5, ">> Is the roof dry?\n> A lost answer.\nThanks."),
            (1, 6, ">> Is the roof dry?\n> Other matters.\nWell.")]
    assert _threads(spark, rows) == {1: (1, None), 2: (2, None), 5: (1, 1), 6: (2, 2)}


def test_threads_of_no_messages(spark):
    assert quotations.conversations(spark.createDataFrame([], "forum long, message long, text string")).count() == 0
