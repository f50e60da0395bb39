"""Surrogates for personal data: the same person or address gets the same stand-in everywhere.

E-mail addresses, telephone, card and account numbers, IP addresses and names
behind a title are found by pattern; the same names without a title are then
replaced in the whole text.  Each distinct one gets a replacement of
its type, derived from a secret key: names keep gender and script, numbers and
addresses their format.  Replacements are checked against each other and
against everything found, and drawn again where two would meet, so distinct
entities stay distinct.  All work is done by built-in column functions.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import table, written

#: Session setting with the secret that replacements are derived from.
KEY_SETTING = "keyflow.surrogates.key"

_FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Madame", "Mme", "Mlle", "Signora", "г-жа", "Госпожа", "Κυρία"]
_MALE_TITLES = ["Mr", "Sir", "Herr", "Señor", "Sr", "Monsieur", "Signor", "г-н", "Господин", "Κύριος"]
_FEMALE_TITLES += ["Madam", "Lady", "Dame", "Doña", "Dra", "Professorin"]
_MALE_TITLES += ["Mister", "Lord", "Herrn", "Don"]
_OTHER_TITLES = ["Dr", "Doctor", "Doktor", "Docteur", "Prof", "Professor", "Mx", "Rev", "д-р", "Доктор", "проф", "Профессор"]
_TITLES = "|".join(_FEMALE_TITLES + _MALE_TITLES + _OTHER_TITLES)
# A joined part such as O'Brien is one name, a possessive s is not part of it.
_NAME = r"\p{Lu}(?:\p{L}|['’-](?!s(?!\p{L}))(?=\p{L}))++"
_PARTICLE = r"(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|al|bin|ibn|ter|zu)"
#: A name anywhere in a text, with or without a title.
_WORD = rf"(?<!\p{{L}}){_NAME}"
_LOCAL = r"[\p{L}\p{N}._%+-]"

#: Kinds of entities and their patterns, in the order in which they are tried.
PATTERNS = {
    "email": rf"(?<!{_LOCAL}){_LOCAL}++@[\p{{L}}\p{{N}}-]++(?:\.[\p{{L}}\p{{N}}-]++)+",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)",
    "number": r"(?<![\w.,-])\d(?:[ -]?\d){11,18}(?![\w]|[.,]\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?![\w])",
    "name": (rf"(?<![\p{{L}}])(?:(?:{_TITLES})\.?\s)++(?:\p{{Lu}}\.\s?|{_PARTICLE}\s)*+{_NAME}"
             rf"(?:\s(?:\p{{Lu}}\.\s?|{_PARTICLE}\s)*+{_NAME})*+"),
}
ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())

#: Given names by gender, and family names, for each script.
NAMES = {
    "Latin": {"female": ["Anna", "Clara", "Diana", "Elena", "Julia", "Laura", "Maria", "Nina", "Sara", "Vera"],
              "male": ["Adam", "Bruno", "Daniel", "Felix", "Hugo", "Leo", "Martin", "Oscar", "Simon", "Victor"],
              "family": ["Adler", "Barros", "Conrad", "Duval", "Ferrer", "Garner", "Keller", "Lindon", "Moran", "Vidal"]},
    "Cyrillic": {"female": ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "София"],
                 "male": ["Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Роман"],
                 "family": ["Белко", "Гринчук", "Дорошенко", "Коваль", "Лысенко", "Мороз", "Савчук", "Ткач"]},
    "Greek": {"female": ["Άννα", "Ελένη", "Ειρήνη", "Μαρία", "Νίκη", "Σοφία"],
              "male": ["Ανδρέας", "Γιώργος", "Νίκος", "Παύλος", "Πέτρος", "Στέφανος"],
              "family": ["Αλεξίου", "Βασιλείου", "Γεωργίου", "Δημητρίου", "Ιωάννου", "Νικολάου"]},
}
_SYLLABLES = {"Latin": ["ba", "del", "mir", "no", "ra", "sen", "ti", "vo"],
              "Cyrillic": ["ва", "дел", "мир", "но", "ра", "сен", "ти", "во"],
              "Greek": ["βα", "δελ", "μιρ", "νο", "ρα", "σεν", "τι", "βο"]}
_LETTERS = {"Latin": "abcdefghijklmnopqrstuvwxyz", "Cyrillic": "абвгдежзиклмнопрстуфхцчшэюя",
            "Greek": "αβγδεζηθικλμνξοπρστυφχψω"}
# Behind a title that tells no gender.
NAMES["Latin"]["given"] = ["Alex", "Charlie", "Jamie", "Kim", "Robin", "Sam", "Toni"]
NAMES["Cyrillic"]["given"] = ["Валя", "Женя", "Саша", "Слава"]
NAMES["Greek"]["given"] = NAMES["Greek"]["female"] + NAMES["Greek"]["male"]
#: Redraws of an address after which its surrogate grows longer, so that short ones can't run out.
SAME_LENGTH_DRAWS = 8


def _draw(key: str, *about: Column | str) -> Column:
    """64 hexadecimal digits that only the key's owner can derive."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *about), 256)


def _number(digits: Column, at, width: int = 4) -> Column:
    return F.conv(F.substring(digits, at if isinstance(at, Column) else F.lit(at), F.lit(width)), 16, 10).cast("int")


def _pick(options: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, options)), F.pmod(number, F.lit(len(options))) + 1)


def _reshaped(value: Column, drawn: Column) -> Column:
    """``value`` with every digit and letter drawn anew, in its script, and everything else in place."""
    def changed(sign: Column, i: Column) -> Column:
        # Longer values go on from the start of the digits, each time with another factor.
        number = _number(drawn, F.pmod(i * 3, F.lit(60)) + 1) * (F.floor(i / 20).cast("int") * 2 + 1)
        of = lambda script: F.substring(
            F.lit(_LETTERS[script]), F.pmod(number, F.lit(len(_LETTERS[script]))) + 1, F.lit(1))
        letter = (F.when(sign.rlike(r"\p{IsCyrillic}"), of("Cyrillic")).when(sign.rlike(r"\p{IsGreek}"), of("Greek"))
                  .otherwise(of("Latin")))
        return (F.when(sign.rlike(r"\p{Nd}"), F.pmod(number, F.lit(10)).cast("string"))
                .when(sign.rlike(r"\p{Lu}"), F.upper(letter)).when(sign.rlike(r"\p{L}"), letter).otherwise(sign))

    return F.array_join(F.transform(F.split(value, ""), changed), "")


def _name(value: Column, group: str, drawn: Column, attempt: Column) -> Column:
    """A name of the same script and case; further attempts add syllables, so names never run out."""
    def of(script: str) -> Column:
        more = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda i: F.when(
            i <= attempt, _pick(_SYLLABLES[script], _number(drawn, i * 4 + 1))))
        return F.concat(_pick(NAMES[script][group], _number(drawn, 1)), F.array_join(more, ""))

    name = F.when(value.rlike(r"\p{IsCyrillic}"), of("Cyrillic")).when(value.rlike(r"\p{IsGreek}"), of("Greek")).otherwise(of("Latin"))
    return F.when((F.upper(value) == value) & (F.length(value) > 1), F.upper(name)).otherwise(name)


def surrogate(key: str) -> Column:
    """The replacement of the columns ``kind`` and ``value`` at the given ``attempt``."""
    value, attempt, drawn = F.col("value"), F.col("attempt"), _draw(key, "kind", "value", F.col("attempt").cast("string"))
    host = F.substring_index(value, "@", -1)
    ending = F.substring_index(host, ".", -1)
    address = F.concat(
        _reshaped(F.substring_index(value, "@", 1), drawn),
        F.when(attempt > SAME_LENGTH_DRAWS, F.substring(drawn, 57, 8)).otherwise(""), F.lit("@"),
        # One host stays one host.
        _reshaped(F.substring(host, F.lit(1), F.length(host) - F.length(ending)), _draw(key, F.lit("host"), F.lower(host))), ending)
    octets = F.concat_ws(".", *(F.pmod(_number(drawn, 4 * i + 1), F.lit(254)) + 1 for i in range(4)))
    country = F.regexp_extract(value, r"^\+\d{1,3}", 0)
    phone = F.concat(country, _reshaped(F.substring(value, F.length(country) + 1, F.length(value)), drawn))
    return (F.when(F.col("kind") == "email", address).when(F.col("kind") == "ip", octets)
            .when(F.col("kind") == "phone", phone).when(F.col("kind") == "number", _reshaped(value, drawn))
            .when(F.col("kind") == "female", _name(value, "female", drawn, attempt))
            .when(F.col("kind") == "male", _name(value, "male", drawn, attempt))
            .when(F.col("kind") == "given", _name(value, "given", drawn, attempt))
            .otherwise(_name(value, "family", drawn, attempt)))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind, value, surrogate`` for distinct ``entities(kind, value)``, no two alike.

    A replacement that another entity got first, or that is itself an entity
    in the texts, is drawn again until none is left.
    """
    known = entities.select(F.lower("value").alias("taken")).distinct()
    assigned = entities.withColumn("attempt", F.lit(0))
    while True:
        drawn = assigned.withColumn("surrogate", surrogate(key))
        first = Window.partitionBy(F.lower("surrogate")).orderBy("attempt", F.xxhash64("kind", "value"), "kind", "value")
        checked = written(
            drawn.withColumn("place", F.row_number().over(first))
            .join(known, F.lower("surrogate") == F.col("taken"), "left")
            .withColumn("again", (F.col("place") > 1) | F.col("taken").isNotNull())
            .select("kind", "value", "attempt", "surrogate", "again"), "surrogates")
        if checked.where("again").isEmpty():
            return checked.select("kind", "value", "surrogate")
        assigned = checked.select("kind", "value", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def _renamed(text: Column, names: Column) -> Column:
    """``text`` with every name that is a key of the map ``names`` replaced."""
    found = F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))
    return F.array_join(F.flatten(F.zip_with(F.split(text, _WORD, -1), found, lambda gap, name: F.array(
        gap, F.coalesce(F.try_element_at(names, name), name, F.lit(""))))), "")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``, the number of places.

    Null texts stay null and have none.  Equal entities get equal surrogates
    in all rows, whether or not rows or ids repeat; another ``key`` gives others.
    Names behind a title are replaced without one too, in the same text, unless
    the text also has them in lower case, as ordinary words.
    """
    digest = F.unhex(F.md5("text"))
    places = written(
        docs.where("text IS NOT NULL").select(digest.alias("digest"), F.posexplode(
            F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))).alias("place", "mention")).distinct(), "mentions")
    kind = F.coalesce(*(F.when(F.col("mention").rlike(f"^(?:{PATTERNS[k]})$"), k) for k in PATTERNS))
    mentions = written(places.select("mention").distinct().withColumn("kind", kind), "distinct-mentions")
    title = F.regexp_extract("mention", rf"^(?:(?:{_TITLES})\.?\s)++", 0)
    has = lambda titles: title.rlike(rf"(?<!\p{{L}})(?:{'|'.join(titles)})\.?\s")
    parts = F.regexp_extract_all(F.substring("mention", F.length(title) + 1, F.length("mention")), F.lit(_WORD), F.lit(0))
    gender = F.when(has(_FEMALE_TITLES), "female").when(has(_MALE_TITLES), "male").otherwise("given")
    names = mentions.where("kind = 'name'").select("mention", gender.alias("gender"), F.size(parts).alias("n"), F.posexplode(
        parts).alias("i", "value")).select("mention", F.when(F.col("i") == F.col("n") - 1, "family").otherwise(
            F.col("gender")).alias("kind"), "value")
    names = written(names.distinct(), "names")
    others = mentions.where("kind <> 'name'").select("kind", F.col("mention").alias("value"))
    chosen = assign_surrogates(written(others.union(names.select("kind", "value")).distinct(), "entities"), key)
    replaced = (mentions.join(chosen.withColumnRenamed("kind", "_kind"), (F.col("kind") == F.col("_kind")) & (
        F.col("mention") == F.col("value")), "left").select("mention", F.col("surrogate").alias("new")))
    lists = (places.join(replaced, "mention").groupBy("digest").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("place", "mention", "new"))), lambda p: F.struct(
            p["mention"].alias("mention"), p["new"].alias("new"))).alias("_new")))
    # One stand-in for each name of a text; a family name or a known gender goes before the others.
    rank = F.struct(F.array_position(F.array(*map(F.lit, ["family", "female", "male", "given"])), F.col("kind")), "surrogate")
    known = (places.select("digest", "mention").distinct().join(names.join(chosen, ["kind", "value"]), "mention")
             .groupBy("digest", "value").agg(F.min_by("surrogate", rank).alias("surrogate"))
             .groupBy("digest").agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("_names")))
    lists = lists.join(known, "digest", "left")
    rows = docs.withColumn("_digest", digest).join(lists, F.col("_digest") == F.col("digest"), "left")
    gaps = F.split("text", ENTITY, -1)
    untitled = F.map_filter("_names", lambda name, _: ~F.regexp_like(
        "text", F.concat(F.lit(r"(?<!\p{L})"), F.lower(name), F.lit(r"(?!\p{L})"))))
    rows = rows.withColumn("_untitled", untitled)
    between = lambda gap: F.when(F.col("_untitled").isNull(), gap).otherwise(_renamed(gap, F.col("_untitled")))
    text = F.when(F.col("_new").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(F.zip_with(
        gaps, "_new", lambda gap, p: F.array(between(gap), F.coalesce(
            p["new"], _renamed(p["mention"], F.col("_names")), F.lit(""))))), ""))
    more = F.when(F.col("_untitled").isNull(), 0).otherwise(F.aggregate(gaps, F.lit(0), lambda n, gap: n + F.size(F.filter(
        F.regexp_extract_all(gap, F.lit(_WORD), F.lit(0)), lambda name: F.map_contains_key("_untitled", name)))))
    return rows.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns),
                       (F.coalesce(F.size("_new"), F.lit(0)) + more).cast("long").alias("n_replaced"))


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates in place of personal data: ``doc_id, text, n_replaced``.

    The key is the session's setting ``KEY_SETTING``.  Without it one is drawn that nobody knows, so
    surrogates can't be traced back, and differ between runs.
    """
    key = spark.conf.get(KEY_SETTING, None) or token_hex(32)
    return replace_personal_data(table(spark, folder, "documents").select("doc_id", "text"), key)
