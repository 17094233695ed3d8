"""Replace personal data in texts by keyed surrogates of the same kind.

1. Entities are found in each text with one pattern.
2. Every distinct entity gets a surrogate that a secret key and the entity's
   canonical form decide: the same person, number or address has the same
   surrogate in all texts and spellings. Surrogates keep the type, the gender and
   script of names, the case, and the punctuation of numbers.
3. Surrogates that two entities share, or that equal an entity of the corpus, are
   drawn again until none is left, so different entities stay different.
4. The surrogates return to the texts by the hash of the text.

Every text is searched once and kept with what was found, so only texts with entities
move to their surrogates; all others are final where they were searched.
Only distinct entities and their places are grouped, never texts by entity, so an
address in a third of all texts is one row of the dictionary.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.given_names import GIVEN_NAMES
from keyflow.session import materialize


def any_of(words: list[str]) -> str:
    """A pattern for any of the words that reads their common beginnings once."""
    tree: dict = {}
    for word in words:
        node = tree
        for letter in word:
            node = node.setdefault(letter, {})
        node[""] = {}

    def pattern(node: dict) -> str:
        rest = "|".join(letter + pattern(below) for letter, below in sorted(node.items()) if letter)
        return f"(?:{rest}){'?' if '' in node else ''}" if rest else ""

    return pattern(tree)


#: Syllables from which family names are made, by script.
FAMILY_SYLLABLES = {
    "latin": "bar ben cor dal den fer gor hal kel lan mar mon nor pel ras sel tor val ver wil",
    "cyrillic": "бар вел гор дан зор кал лев мар нор пет рог сав тар хол чер",
    "greek": "βασ γερ δαν καλ λαμ μαν νικ παπ ραλ σαρ τσα φιλ χρι",
}
_LISTED = any_of([name for names in GIVEN_NAMES.values() for name in names.split()])
#: Words that make the names before them a place or an institution, and words that make the name after them a place.
_INSTITUTIONS = any_of(
    """Abbey Academy Airport Avenue Basilica Bay Beach Boulevard Bridge Cathedral Church Coast College County Dynasty Falls Festival Foundation
    Gallery Gardens Harbor Harbour Hospital Hotel Institute International Island Islands Library Memorial Museum Observatory Palace Prize
    Road School Square Stadium Station Street Theater Theatre Tower University Zoo""".split())
_BEFORE_PLACES = "Cape|Fort|Lake|Los|Mount|Port|San|Santa|Saint|São|St|St\\."
_PLACE = rf"(?:\p{{Lu}}\p{{L}}+ ){{0,3}}{_INSTITUTIONS}(?!\p{{L}})"
_GIVEN = rf"(?<!\p{{L}})(?<!(?:{_BEFORE_PLACES}) )(?:{_LISTED})"
_TITLE = r"(?:Mrs|Ms|Miss|Mr|Dr|Prof|Mme|Frau|Herr|Sra|Sr)\.? "

#: What precedes a phone number at home and abroad.
COUNTRY_CODE = r"^\+\d{1,3}(?=\D)|^0(?=[1-9]\d{1,3}[ -]\d{3,4}[ -]\d{3,4}$)"

#: How entities look, grouped by their first character so that most characters are passed by one test.
DIGITS = (
    r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)",
    r"(?<![\d.])\d{4}(?<gap>[ -]?)\d{4}\k<gap>\d{4}\k<gap>\d{1,7}(?!\d)",
    r"(?<![\d.])\d{4}(?<space>[ -])\d{6}\k<space>\d{5}(?!\d)",
    r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    r"(?<![\d.,-])0[1-9]\d{1,3}[ -]\d{3,4}[ -]\d{3,4}(?![\d-])",
    r"(?<![\d+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)",
)
NAMES = (
    rf"{_GIVEN}(?= \p{{Lu}}\p{{Ll}})(?! {_PLACE})",
    rf"(?<= )(?:(?<={_TITLE})|(?<={_GIVEN} )(?!{_PLACE}))\p{{Lu}}\p{{Ll}}+(?:-\p{{Lu}}\p{{Ll}}+)?(?!\p{{L}})",
)
SECRET = (
    r"(?<=\")(?<=(?:token|secret|password|api_key) {0,2}[=:] {0,2}\")[^\"\s]{8,}+(?=\")"
    # Without quotation marks a secret has letters and digits.
    r"|(?<=[=:] ?)(?<=(?i:token|secret|password|api_key) ?[=:] ?)(?=[^\s\"',;&<>()]*\d)(?=[^\s\"',;&<>()]*\p{L})[^\s\"',;&<>()]{8,}+"
)
#: Latin, Greek and Cyrillic letters. Scripts without spaces may touch an address that is written in these.
_ALPHABETS = r"a-zA-Z\u00C0-\u052F\u1E00-\u1FFF"
_LOCAL, _OTHER = rf"[{_ALPHABETS}\d._%+-]", rf"[\p{{L}}\p{{M}}&&[^{_ALPHABETS}]]"
EMAIL = (
    rf"(?:(?<!{_LOCAL}){_LOCAL}++|(?<!{_OTHER}){_OTHER}++)@"
    rf"(?:[\p{{L}}\p{{M}}\d-]++\.)+(?:[{_ALPHABETS}\d-]++|{_OTHER}++)"
)
ANY_ENTITY = rf"(?=[\d+(])(?:{'|'.join(DIGITS)})|(?=\p{{Lu}})(?:{'|'.join(NAMES)})|{SECRET}|{EMAIL}"
#: After so many draws a surrogate may grow longer than the entity.
DRAWS_IN_FORMAT = 6


def kind_of(entity: Column) -> Column:
    """The kind of a found entity, by its form alone."""
    listed = entity.rlike(f"^(?:{_LISTED})$")
    digits = F.length(F.regexp_replace(entity, r"\D", ""))
    return (
        F.when(entity.rlike(r"^[^@\s]+@[^@\s]+\.[^@\s]+$"), "email").when(listed, "given").when(entity.rlike(r"^\p{Lu}\p{Ll}+(-\p{Lu}\p{Ll}+)?$"), "family")
        .when(entity.rlike(r"^(\d{1,3}\.){3}\d{1,3}$"), "address").when(entity.rlike(r"^\d[\d -]+$") & (digits >= 13), "card")
        .when(entity.rlike(r"^[\d +().-]+$"), "number").otherwise("secret")
    )


def _pick(options: str, seed: Column, part: int) -> Column:
    """One of the words in ``options`` for this seed."""
    words = options.split()
    return F.element_at(F.split(F.lit(" ".join(words)), " "), (F.pmod(F.xxhash64(seed, F.lit(part)), F.lit(len(words))) + 1).cast("int"))


def _digits(seed: Column, n: Column) -> Column:
    """``n`` digits, the first from 1 to 9."""
    return F.transform(F.sequence(F.lit(1), n), lambda i: F.when(
        i == 1, F.pmod(F.xxhash64(seed, i), F.lit(9)) + 1).otherwise(F.pmod(F.xxhash64(seed, i), F.lit(10))))


def _with_check_digit(digits: Column) -> Column:
    """Card digits whose last one makes the Luhn sum a multiple of ten."""
    body = F.slice(digits, 1, F.size(digits) - 1)
    total = F.aggregate(F.transform(F.reverse(body), lambda d, i: F.when(
        i % 2 == 0, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d)), F.lit(0).cast("long"), lambda a, d: a + d)
    return F.concat(body, F.array(F.pmod(-total, F.lit(10))))


#: Letters and reserved domains by script; all other scripts use Latin ones.
SCRIPT_LETTERS = {
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
    r"\p{IsHan}": "安北城春大东方光海和花江金林明南青山石水天文西阳云",
}
SCRIPT_DOMAINS = {
    r"\p{IsCyrillic}": "пример.испытание",
    r"\p{IsGreek}": "παράδειγμα.δοκιμή",
    r"\p{IsHan}": "例子.测试",
}


def _letters(seed: Column, text: Column) -> Column:
    """The text with other letters of the same scripts and other digits, marks in place; hexadecimal text stays so."""
    hexadecimal = text.rlike("^[0-9a-f]+$")
    one_of = lambda letters, size, i: F.substr(F.lit(letters), (F.pmod(F.xxhash64(seed, i), size) + 1).cast("int"), F.lit(1))
    return F.array_join(F.transform(F.split(text, "(?!^)"), lambda c, i: reduce(
        lambda rest, x: rest.when(c.rlike(x[0]), one_of(x[1], F.lit(len(x[1])), i)), SCRIPT_LETTERS.items(),
        F.when(c.rlike(r"\d"), F.pmod(F.xxhash64(seed, i), F.lit(10)).cast("string"))
    ).when(c.rlike(r"\p{L}"), one_of("abcdefghijklmnopqrstuvwxyz", F.when(hexadecimal, 6).otherwise(26), i)).otherwise(c)), "")


def canonical(entity: Column, kind: Column) -> Column:
    """What all spellings of an entity have in common.

    Numbers: the digits after a country code. All but secrets: lower-case letters.
    """
    return F.when(kind.isin("card", "number"), F.regexp_replace(entity, rf"{COUNTRY_CODE}|\D", "")).when(
        kind == "secret", entity).otherwise(F.lower(entity))


def surrogate(entity: Column, kind: Column, seed: Column, draw: Column) -> Column:
    """The surrogate of an entity in the entity's own format; later draws may be longer."""
    code = F.regexp_extract(entity, COUNTRY_CODE, 0)
    marks = F.split(F.substr(entity, F.length(code) + 1), r"\d")
    count = F.size(marks) - 1
    fill = lambda digits: F.array_join(F.zip_with(
        marks, digits, lambda m, d: F.concat(m, F.coalesce(d.cast("string"), F.lit("")))), "")
    number = F.when(count > 0, F.concat(code, fill(_digits(seed, count))))
    card = F.when(count > 1, fill(_with_check_digit(_digits(seed, count))))
    address = F.concat_ws(".", F.pmod(F.xxhash64(seed, F.lit(0)), F.lit(223)) + 1, *(
        F.pmod(F.xxhash64(seed, F.lit(i)), F.lit(256)) for i in (1, 2, 3)))
    domain = reduce(lambda rest, x: rest.when(entity.rlike(f"@.*{x[0]}"), F.lit(x[1])), SCRIPT_DOMAINS.items(), F.when(F.lit(False), entity))
    email = F.concat(_letters(seed, F.lower(F.split_part(entity, F.lit("@"), F.lit(1)))), F.lit("@"),
                     domain.otherwise(_pick("example.com example.org example.net", seed, -1)))
    script = F.when(entity.rlike(r"\p{IsCyrillic}"), "cyrillic").when(entity.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
    given = reduce(lambda rest, x: rest.when(entity.rlike(f"^{any_of(x[1].split())}$"), F.concat(
        _pick(x[1], seed, 0), F.when(draw > 0, F.concat(F.lit("-"), _pick(x[1], seed, 1))).otherwise(F.lit("")))),
        GIVEN_NAMES.items(), F.when(F.lit(False), entity))
    family = reduce(lambda rest, x: rest.when(script == x[0], F.initcap(F.concat(*(_pick(x[1], seed, i) for i in range(4))))),
                    FAMILY_SYLLABLES.items(), F.when(F.lit(False), entity))
    found = F.when(kind == "email", email).when(kind == "given", given).when(kind == "family", family).when(
        kind == "address", address).when(kind == "card", card).when(kind == "number", number).otherwise(_letters(seed, entity))
    longer = F.when(kind == "email", F.concat(F.substr(F.sha2(seed, 256), F.lit(1), F.lit(12)), found)).when(
        kind.isin("given", "family"), F.concat(found, F.lit("-"), F.initcap(_letters(F.concat(seed, F.lit("+")), F.lit("aaaaaaaaaaaa"))))).otherwise(
        F.concat(found, F.array_join(_digits(F.concat(seed, F.lit("+")), F.lit(12)), "")))
    return F.when(draw < DRAWS_IN_FORMAT, found).otherwise(longer)


def surrogate_dictionary(entities: DataFrame, key: str) -> DataFrame:
    """``entity`` and ``surrogate`` for the distinct ``entity`` values, none shared by two entities.

    Spellings of one entity share a draw. In every round entities whose surrogate
    is taken, by an entity that sorts earlier or by a real one, draw again.
    """
    kinds = entities.select("entity", kind_of(F.col("entity")).alias("kind"))
    drawn = kinds.withColumn("canonical", canonical(F.col("entity"), F.col("kind"))).withColumn("draw", F.lit(0))
    while True:
        seed = F.sha2(F.concat_ws("\x1f", F.lit(key), "kind", "canonical", F.col("draw").cast("string")), 256)
        drawn = materialize(drawn.withColumn("surrogate", surrogate(F.col("entity"), F.col("kind"), seed, F.col("draw"))), "surrogates")
        # An entity claims its own form before all surrogates; among these the earliest draw keeps it.
        claims = drawn.select("kind", canonical(F.col("surrogate"), F.col("kind")).alias("form"), F.struct("draw", "canonical").alias("by"))
        real = drawn.select("kind", F.col("canonical").alias("form"), F.struct(F.lit(-1).alias("draw"), F.lit("").alias("canonical")).alias("by"))
        owners = claims.union(real).groupBy("kind", "form").agg(F.min("by").alias("owner"))
        losers = claims.join(owners, ["kind", "form"]).where("by != owner").select(
            F.col("kind").alias("of_kind"), F.col("by.canonical").alias("loser")).distinct()
        if losers.isEmpty():
            return drawn.select("entity", "surrogate")
        drawn = drawn.join(losers, (F.col("kind") == F.col("of_kind")) & (F.col("canonical") == F.col("loser")), "left").select(
            "entity", "kind", "canonical", (F.col("draw") + F.col("loser").isNotNull().cast("int")).alias("draw"))


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """Each row of ``docs`` (``row``, ``text``) with ``safe_text`` and the number of ``entities`` replaced.

    Texts without entities, null and empty ones stay as they are.
    """
    searched = materialize(docs.select(
        "row", "text", F.xxhash64("text").alias("of_text"), F.regexp_extract_all("text", F.lit(ANY_ENTITY), F.lit(0)).alias("found")), "searched")
    has_entities = F.coalesce(F.size("found") > 0, F.lit(False))
    private = searched.where(has_entities)
    found = materialize(private.groupBy("of_text").agg(F.first("found").alias("found")), "entities")
    places = found.select("of_text", F.posexplode("found").alias("place", "entity"))
    names = surrogate_dictionary(places.select("entity").distinct(), key)
    ready = places.join(names, "entity").groupBy(F.col("of_text").alias("key")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "surrogate"))), lambda x: x["surrogate"]).alias("surrogates"))
    pieces = F.split("text", ANY_ENTITY)
    joined = F.array_join(F.zip_with(pieces, F.col("surrogates"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    replaced = private.join(ready, F.col("of_text") == F.col("key")).select(
        "row", joined.alias("safe_text"), F.size("surrogates").cast("long").alias("entities"))
    return searched.where(~has_entities).select("row", F.col("text").alias("safe_text"), F.lit(0).cast("long").alias("entities")).union(replaced)
