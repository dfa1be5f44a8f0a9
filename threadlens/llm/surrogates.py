"""Replacing personal data by surrogates.

Each detected value gets a made-up one of the same kind and form: digits for digits, letters
of the same script and case, valid addresses for addresses, given names of the same gender.
Surrogates depend on a secret key and the value alone, so a person or account that is named
in many documents stays one and the same, also where numbers have other separators and
addresses or hexadecimal tokens are in capitals. A check over all values of the corpus gives a new
surrogate to any that would equal another surrogate or a real value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.text import read_documents
from threadlens.operators.sizing import broadcast_measured
from threadlens.session import stored

#: Given names by script and gender.
GIVEN_NAMES = (
    "James John Robert Michael William David Thomas Daniel Paul Peter Hans Jean Pierre Carlos José Juan Luis Miguel".split(),
    "Mary Anna Maria Elizabeth Jennifer Linda Susan Sarah Laura Emma Julia Petra Claire Sophie Carmen Lucía Elena Isabel".split(),
    "Иван Пётр Алексей Дмитрий Сергей Николай Михаил Андрей".split(),
    "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана".split(),
    "Γιώργος Νίκος Δημήτρης Κώστας Γιάννης".split(),
    "Ελένη Κατερίνα Βασιλική Σοφία Ιωάννα".split(),
)
#: Words before a surname that say it is one. They stay.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra Pan Pani Bay Bayan Г-н Г-жа".split()
#: Letters and digits that stand in for each other; capitals follow their small letters. The
#: last ones are those that other languages add to the Latin alphabet.
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "àáâäãåçèéêëìíîïñòóôöõùúûü", "абвгдежзийклмнопрстуфхцчшщъыьэюяё",
             "αβγδεζηθικλμνξοπρστυφχψωάέήίόύώ",
             "".join(c for c in map(chr, (*range(0x100, 0x180), *range(0x1EA0, 0x1EFA))) if c != c.upper() and c.upper().lower() == c))
#: Scripts without capitals: first and last code point of the block, then of the letters drawn
#: for it. Hebrew, Arabic, Devanagari, Thai, Hiragana, Katakana, Chinese, Korean.
SCRIPTS = ((0x0590, 0x05FF, 0x05D0, 0x05EA), (0x0600, 0x06FF, 0x0628, 0x063A), (0x0900, 0x097F, 0x0915, 0x0939),
           (0x0E00, 0x0E7F, 0x0E01, 0x0E2E), (0x3040, 0x309F, 0x304B, 0x3062), (0x30A0, 0x30FF, 0x30AB, 0x30C2),
           (0x3400, 0x9FFF, 0x4E00, 0x9FA5), (0xAC00, 0xD7A3, 0xAC00, 0xD7A3))
#: After so many draws that collide, a value gets one character more; after MOST_DRAWS the job fails.
PATIENCE, MOST_DRAWS = 4, 400
_COUNTRY = r"^\+\d{1,3}(?=[ .(-])"
_HEXADECIMAL = "^(?:[0-9a-f]+|[0-9A-F]+)$"
_NAME = r"[\p{L}\p{N}-]"
#: Kinds of personal data, each with what it looks like; the first that fits counts.
PATTERNS = {
    "email": rf"(?<![\p{{L}}\p{{N}}._%+-])[\p{{L}}\p{{N}}._%+-]++@{_NAME}++(?:\.{_NAME}++)+",
    "address": r"(?<![\p{N}.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "account": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "card": r"(?<![\p{L}\p{N}])\d{4}(?<gap>[ -]?)\d{4}\k<gap>\d{4}\k<gap>\d{1,7}(?![\p{L}\p{N}])",
    "phone": r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]?\d{3,4}(?![\p{L}\p{N}])",
    "number": r"(?<![\p{L}\p{N}])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}])",
    "secret": r"(?<![\p{L}\p{N}])(?=[A-Za-z_-]*\d)[A-Za-z0-9_-]{24,}+(?![\p{L}\p{N}])",
    "name": (rf"(?<!\p{{L}})(?=\p{{Lu}})(?:{'|'.join(n for names in GIVEN_NAMES for n in names)}|(?:{'|'.join(TITLES)})\.?) "
             r"\p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)?"),
}
_ANY = "|".join(PATTERNS.values())
#: Text without any of these holds no personal data but names.
_HINT = r"[@\d]"


def found_values(text: Column) -> Column:
    """The personal data in a text, in order."""
    return F.when(text.rlike(_HINT), F.regexp_extract_all(text, F.lit(_ANY), F.lit(0))).otherwise(
        F.regexp_extract_all(text, F.lit(PATTERNS["name"]), F.lit(0)))


def _kind(value: Column) -> Column:
    kind = F.lit("name")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(value.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _entity(kind: Column, value: Column) -> Column:
    """What all ways to write a value have in common."""
    country = F.regexp_extract(value, _COUNTRY, 0)
    return (F.when(kind.isin("card", "number"), F.regexp_replace(value, r"\D", ""))
            .when(kind == "phone", F.concat(country, F.lit(" "), F.regexp_replace(F.substr(value, F.length(country) + 1), r"\D", "")))
            .when(kind == "account", F.regexp_replace(value, " ", ""))
            .when((kind == "email") | (kind == "secret") & value.rlike(_HEXADECIMAL), F.lower(value)).otherwise(value))


def _draw(digest: Column, at: Column, size: int) -> Column:
    """A number below ``size`` from four hex digits of a digest, other ones for each ``at``."""
    return (F.conv(F.substr(digest, at * 4 % 124 + 1, F.lit(4)), 16, 10).cast("int") + at) % size


def _same_form(value: Column, digest: Column) -> Column:
    """Each letter and digit replaced by one of its alphabet, whatever stands between them."""
    def other(character: Column, at: Column) -> Column:
        small = F.lower(character)
        plain = F.translate(small, "ßς", "sσ")
        place_in_value = F.length(F.regexp_replace(F.left(value, at), r"[^\p{L}\p{N}]", ""))
        other_script = F.when(plain.rlike(r"\p{L}"), F.substr(F.lit(ALPHABETS[1]), _draw(digest, place_in_value, 26) + 1, F.lit(1))).when(
            plain.rlike(r"\p{N}"), _draw(digest, place_in_value, 10).cast("string")).otherwise(character)
        code = F.ascii(character)
        for first, last, least, most in SCRIPTS:
            drawn = (code - first + _draw(digest, place_in_value, most - least + 1)) % (most - least + 1) + least
            letter = F.decode(F.unhex(F.lpad(F.hex(drawn), 4, "0")), "UTF-16BE")
            other_script = F.when(code.between(first, last) & character.rlike(r"\p{L}"), letter).otherwise(other_script)
        out = F.when(code > 127, other_script).otherwise(character)
        for letters in ALPHABETS:
            place = F.instr(F.lit(letters), plain)
            out = F.when(place > 0, F.substr(F.lit(letters), (place + _draw(digest, place_in_value, len(letters))) % len(letters) + 1,
                                             F.lit(1))).otherwise(out)
        return F.when(character != small, F.upper(out)).otherwise(out)
    return F.array_join(F.transform(F.split(value, ""), other), "")


def _checksum(number: Column) -> Column:
    """The sum by which card numbers check themselves (Luhn), modulo 10."""
    digits = F.transform(F.split(F.reverse(F.regexp_replace(number, r"\D", "")), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(digits, F.lit(0), lambda a, b: a + b) % 10


def surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """A value of the same kind and form. Card numbers pass or fail their checksum as before,
    internet addresses stay valid, and e-mail top-level domains and country codes remain. A
    surname gets the same surrogate with every given name and title."""
    digest = F.sha2(F.concat_ws("\n", F.lit(key), kind, attempt.cast("string"), _entity(kind, value)), 512)
    form = _same_form(value, digest)
    host = F.array_join(F.transform(F.split(value, r"\."), lambda _, i: _draw(digest, i, 256).cast("string")), ".")
    last = (F.right(form, F.lit(1)).cast("int") + _checksum(value) - _checksum(form) + 10) % 10
    card = F.concat(F.substr(form, F.lit(1), F.length(form) - 1), last.cast("string"))
    domain = F.regexp_extract(value, r"\.[^.]+$", 0)
    email = F.concat(F.substr(form, F.lit(1), F.length(form) - F.length(domain)), domain)
    country = F.regexp_extract(value, _COUNTRY, 0)
    phone = F.concat(country, F.substr(form, F.length(country) + 1))
    given = F.substring_index(value, " ", 1)
    new_given = given
    for names in GIVEN_NAMES:
        known = F.array(*map(F.lit, names))
        new_given = F.when(F.array_contains(known, given), F.get(known, _draw(digest, F.lit(29), len(names)))).otherwise(new_given)
    surname = F.substr(value, F.length(given) + 2)
    name = F.concat_ws(" ", new_given, _same_form(surname, F.sha2(F.concat_ws("\n", F.lit(key), F.lit("surname"), surname), 512)))
    hexadecimal = F.left(F.concat(digest, F.sha2(digest, 512)), F.length(value))
    hexadecimal = F.when(value == F.lower(value), hexadecimal).otherwise(F.upper(hexadecimal))
    more = F.left(digest, F.floor(attempt / PATIENCE).cast("int"))
    digits, letters = F.translate(more, "abcdef", "012345"), F.translate(more, "0123456789", "ghijklmnop")
    return (F.when((kind == "secret") & value.rlike(_HEXADECIMAL), F.concat(hexadecimal, more)).when(kind == "email", F.concat(letters, email))
            .when(kind == "address", host).when(kind == "card", F.concat(card, digits)).when(kind == "phone", F.concat(phone, digits))
            .when(kind == "name", F.concat(name, letters)).otherwise(F.concat(form, digits)))


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """value, surrogate for the distinct ``values`` (value). Ways to write one value get the
    same surrogate in their own form; no surrogate equals another's or any of the values,
    however written. Values that collide are drawn again, and made longer where room is
    short, until none does."""
    values = stored(values.distinct().select(_kind(F.col("value")).alias("kind"), "value")
                    .withColumn("entity", _entity(F.col("kind"), F.col("value"))), "personal-values")
    entities = stored(values.groupBy("kind", "entity").agg(F.min("value").alias("value")), "personal-entities")
    drawn = entities.withColumn("attempt", F.lit(0))
    for _ in range(MOST_DRAWS):
        made = surrogate(F.col("kind"), F.col("value"), F.col("attempt"), key)
        drawn = stored(drawn.select("kind", "entity", "value", "attempt", made.alias("made"))
                       .withColumn("made", _entity(F.col("kind"), F.col("made"))), "surrogates")
        first = drawn.groupBy("made").agg(F.min("value").alias("first"), F.count("*").alias("shared")).where("shared > 1")
        real = entities.select(F.col("entity").alias("made"), F.lit(None).cast("string").alias("first"))
        taken = stored(first.select("made", "first").unionByName(real.join(drawn, "made", "left_semi"))
                       .groupBy("made").agg(F.when(F.count("*") == F.count("first"), F.min("first")).alias("first")),
                       "surrogate-collisions")
        if taken.isEmpty():
            break
        again = F.col("first").isNull() | (F.col("first") != F.col("value"))
        clash = taken.withColumnRenamed("made", "of").withColumn("clash", F.lit(True))
        drawn = (drawn.join(broadcast_measured(clash), F.col("made") == F.col("of"), "left")
                 .select("kind", "entity", "value", (F.col("attempt") + F.when(F.col("clash") & again, 1).otherwise(0)).alias("attempt")))
    else:
        raise RuntimeError(f"no free surrogates left for values like {taken.first()['made']!r}")
    attempts = drawn.select("kind", "entity", "attempt")
    return values.join(broadcast_measured(attempts), ["kind", "entity"]).select(
        "value", surrogate(F.col("kind"), F.col("value"), F.col("attempt"), key).alias("surrogate"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """doc_id, text with surrogates, and replaced, the number of replacements, for each row
    of ``docs`` (doc_id, text). A surname alone is replaced where its text names the person
    in full or with a title. Texts without personal data, null and empty ones among them,
    stay as they are. Other columns are not read."""
    docs = docs.select("doc_id", "text")
    found = stored(docs.select("doc_id", F.array_distinct(found_values(F.col("text"))).alias("values"))
                   .where(F.size("values") > 0), "personal-data")
    values = found.select("doc_id", F.explode("values").alias("value"))
    known = stored(assign_surrogates(values.select("value"), key), "value-surrogates")
    new = stored(values.join(broadcast_measured(known), "value").groupBy(F.col("doc_id").alias("of")).agg(
        F.map_from_entries(F.array_distinct(F.collect_list(F.struct("value", "surrogate")))).alias("new")), "document-surrogates")
    hits = F.regexp_extract_all("text", F.lit(_ANY), F.lit(0))
    between = F.split("text", _ANY, -1)
    surnames = F.transform(F.filter(F.map_entries("new"), lambda e: e["key"].rlike(f"^(?:{PATTERNS['name']})$")), lambda e: F.struct(
        F.concat(F.lit(r"(?<![\p{L}-])"), F.substring_index(e["key"], " ", -1), F.lit(r"(?![\p{L}-])")).alias("alone"),
        F.substring_index(e["value"], " ", -1).alias("new")))
    rewritten = F.array_join(F.transform(F.arrays_zip(between.alias("kept"), hits.alias("hit")), lambda p: F.concat(
        F.aggregate("surnames", p["kept"], lambda text, s: F.regexp_replace(text, s["alone"], s["new"])),
        F.coalesce(F.col("new")[p["hit"]], F.lit("")))), "")
    alone = F.aggregate("surnames", F.lit(0), lambda n, s: n + F.regexp_count(F.array_join(between, "\n"), s["alone"]))
    return (docs.join(broadcast_measured(new.withColumn("surnames", surnames)), F.col("doc_id").eqNullSafe(F.col("of")), "left")
            .select("doc_id", F.when(F.col("new").isNull(), F.col("text")).otherwise(rewritten).alias("rewritten"),
                    F.when(F.col("new").isNull(), 0).otherwise(F.size(hits) + alone).alias("replaced"))
            .withColumnRenamed("rewritten", "text"))


def documents_with_surrogates(spark: SparkSession, root: str, key: str = "example-key") -> DataFrame:
    """The documents table's texts without their personal data. Pass a secret ``key``: who
    knows it can tell which surrogate belongs to a guessed value."""
    return replace_personal_data(read_documents(spark, root), key)
