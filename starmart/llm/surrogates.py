"""Replace personal data in texts by surrogates of the same kind and format.

Each distinct entity of the corpus gets one surrogate, made from a keyed hash, so an entity that comes up again, also in
another letter case or with other separators, keeps its surrogate, and different entities keep different ones. Two
entities that hash to the same surrogate, or a surrogate that is itself an entity of the corpus, are found by grouping
and hashed again. Everything runs as column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir

#: Words before a secret value, and titles before the name of a woman or a man; they stay in the text.
_SECRET = r"""(?=[AaPpSsTt])\b(?i:token|secret|password|passwd|api_?key|access_?key)["']?\s{0,3}[=:]\s{0,3}["']?"""
_DEGREES = r"\b\.? (?:(?:Dr|DR|Prof|PROF)\b\.? ){0,3}"
_WOMAN = r"(?=[MFSГ])\b(?:Mrs|MRS|Ms|MS|Miss|MISS|Frau|FRAU|Mme|MME|Sra|SRA|Г-жа)" + _DEGREES
_MAN = r"(?=[MHSГ])\b(?:Mr|MR|Herr|HERR|Monsieur|MONSIEUR|Sr|SR|Г-н)" + _DEGREES
#: A text with a title has one of these, which are quick to look for.
_TITLE_PARTS = ("Mr", "MR", "Ms", "MS", "Miss", "MISS", "Mme", "MME", "Mons", "MONS", "Frau", "FRAU", "Herr", "HERR", "Sr", "SR", "Г-")
_LETTER = r"A-Za-zÀ-ÖØ-öø-ɏЀ-ӿ"

#: A name after a title: initials and a word, then further capitalised words, hyphenated parts and small words between
#: them. It ends before what is an entity of its own: another title, a secret or an email address.
_WORD = rf"(?:[{_LETTER}]+(?:['’][{_LETTER}]{{2,}})+|[{_LETTER}]{{2,}})"
_OTHER = rf"(?!{_WOMAN}|{_MAN}|{_SECRET}|[{_LETTER}\d_.%+-]++@)"
_INITIALS = rf"(?:\p{{Lu}}(?![{_LETTER}'’])\.?[ -]?){{0,4}}"
_SMALL = r"(?:(?:van|von|vom|zu|zur|der|den|de|del|della|di|da|do|dos|das|du|la|le|ter|ten|bin|ibn|al|el|y|e) ){0,3}"
_NAME = rf"{_OTHER}{_INITIALS}{_OTHER}{_WORD}(?:-{_WORD}| {_SMALL}{_OTHER}{_INITIALS}{_OTHER}(?=\p{{Lu}}){_WORD}){{0,9}}"
#: One part of a name, with what stands before it.
_PART = rf"[^{_LETTER}]*[{_LETTER}]+(?:['’][{_LETTER}]+)*"

#: Ten digits in groups, after a 1 or not, that are no part of a longer number. Only spaced groups can go on after a space.
_PLAIN_PHONE = (
    r"(?=\d)(?<!\d)(?<!\d[.-])(?:(?:1[.-])?\d{3}[.-]\d{3}[.-]\d{4}(?![.-]?\d)"
    r"|(?<!\d )(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?![ .-]?\d))"
)

#: What is searched for, in this order. Each pattern can begin at few characters only, so long texts are read quickly.
ENTITIES = {
    "secret": _SECRET + r"[\w+/.=~%$!@#^*:?-]+(?<![.:?!])",
    "email": rf"(?<![{_LETTER}\d_.%+-])[{_LETTER}\d_.%+-]++@[{_LETTER}\d-]{{1,63}}(?:\.[{_LETTER}\d-]{{1,63}}){{1,9}}(?<=[{_LETTER}])",
    "address": r"(?=\d)(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)|\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|" + _PLAIN_PHONE,
    "number": r"(?=\d)(?<![\w.-])(?:(?:\d{4}[ -]?){3}\d{1,7}|\d{3}-\d{2}-\d{4})(?![\w-])",
    "woman": _WOMAN + _NAME,
    "man": _MAN + _NAME,
}

#: Given names by gender, and surnames, by script.
NAMES = {
    ("woman", "latin"): "anna clara diana elena flora greta helena irene julia karla laura maria nora olga paula rosa sofia teresa vera zoe",
    ("man", "latin"): "adam bruno carl david emil felix georg hugo ivan jonas karl leon martin noah oscar paul robert simon thomas viktor",
    ("woman", "cyrillic"): "анна вера галина дарья елена ирина мария нина ольга софия",
    ("man", "cyrillic"): "антон борис виктор глеб денис егор иван максим олег павел",
    ("surname", "latin"): "alder birch brook carver dale ferris gable harrow ingram keller linden marlow norden orwin pell quill rowan sorrel tarn weller",
    ("surname", "cyrillic"): "белых ветренко громыко долгих живаго заречных круглых малыш седых черных",
}
_NAMES = ("woman", "man", "surname")

_ANY = "|".join(f"(?:{p})" for p in ENTITIES.values())


def _kind(found: Column) -> Column:
    """Kind of an entity, told from its own characters."""
    kind = F.when(found.rlike("^" + _SECRET), "secret").when(found.contains("@"), "email")
    kind = kind.when(found.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "address").when(found.rlike(rf"^(?:[+(]|{_PLAIN_PHONE}$)"), "phone")
    return kind.when(found.rlike(r"^[\d -]+$"), "number").when(found.rlike("^" + _WOMAN), "woman").otherwise("man")


def _canonical(kind: Column, value: Column) -> Column:
    """The same for all spellings of one entity."""
    digits = F.regexp_replace(value, r"\D", "")
    return F.when(kind.isin("phone", "number"), digits).otherwise(F.lower(value))


def _surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """A canonical value of the same kind and script, from a keyed hash of ``value`` and ``attempt``.

    The first attempt has the length of ``value``. Later ones are longer, so surrogates never run out.
    """
    stream = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, value, attempt.cast("string")).cast("binary"), 512)
    hexadecimal = value.rlike("^[0-9a-f]+$") & (kind == "secret")
    # As the element of an array, both are worked out once a value and not once a character, of which a secret can have many.
    once = F.array(F.struct(stream.alias("stream"), hexadecimal.alias("hexadecimal")))
    return F.transform(once, lambda x: _spelled_surrogate(kind, value, attempt, x["stream"], x["hexadecimal"]))[0]


def _spelled_surrogate(kind: Column, value: Column, attempt: Column, stream: Column, hexadecimal: Column) -> Column:
    """The surrogate that the hexadecimal digits of ``stream`` stand for."""

    def number(place: Column) -> Column:
        return F.conv(F.substr(stream, F.pmod(place, F.lit(60)) * 2 + 1, F.lit(4)), 16, 10).cast("int")

    def pick(letters: str, place: Column) -> Column:
        return F.substr(F.lit(letters), F.pmod(number(place), F.lit(len(letters))) + 1, F.lit(1))

    def swap(c: Column, place: Column) -> Column:
        return (
            F.when(c.rlike(r"^\d$"), pick("0123456789", place))
            .when(c.rlike("^[a-f]$") & hexadecimal, pick("abcdef", place))
            .when(c.rlike("^[a-z]$"), pick("abcdefghijklmnopqrstuvwxyz", place))
            .when(c.rlike("^[ß-ÿ]$"), pick("àáâãäåçèéêëìíîïñòóôõöùúûüý", place))
            .when(c.rlike("^[а-я]$"), pick("абвгдежзиклмнопрстуфхцчшэюя", place))
            .otherwise(c)
        )

    def spelled(text: Column) -> Column:
        return F.array_join(F.transform(F.split(text, ""), swap), "")

    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda k: F.pmod(number(k), F.lit(254)) + 1), ".")
    domain_end = F.regexp_extract(value, r"\.\p{L}+$", 0)
    longer = F.repeat(F.lit("a"), attempt)
    email = F.concat(spelled(F.concat(longer, F.substr(value, F.lit(1), F.length(value) - F.length(domain_end)))), domain_end)
    # Digits keep their number for some attempts, as most numbers are long enough to differ.
    digits = F.repeat(F.lit("0"), F.greatest(attempt - 5, F.lit(0)))
    name = F.lit(None).cast("string")
    for (gender, script), names in NAMES.items():
        listed = F.array(*[F.lit(x) for x in names.split()])
        own = F.get(listed, F.pmod(number(F.lit(0)), F.size(listed)))
        # A list has few names: from the second attempt on, an ending in the same script keeps them apart.
        ending = spelled(F.repeat(F.lit("aaa" if script == "latin" else "ааа"), attempt))
        fits = value.rlike("[а-яё]") if script == "cyrillic" else ~value.rlike("[а-яё]")
        name = F.when((kind == gender) & fits, F.concat(own, ending)).otherwise(name)
    return (
        F.when(kind == "email", email)
        .when(kind == "address", octets)
        .when(kind == "phone", F.concat(F.left(value, F.lit(1)), spelled(F.concat(F.substr(value, F.lit(2)), digits))))
        .when(kind == "number", spelled(F.concat(value, digits)))
        .when(kind.isin(*_NAMES), name)
        .otherwise(spelled(F.concat(longer, value)))
    )


def _formatted(original: Column, canonical: Column, kind: Column) -> Column:
    """The canonical surrogate in the letter case and with the separators of the original."""

    def fill(state: Column, c: Column) -> Column:
        digit = c.rlike(r"^\d$")
        return F.struct(
            F.concat(state["out"], F.when(digit, F.left(state["rest"], F.lit(1))).otherwise(c)).alias("out"),
            F.when(digit, F.substr(state["rest"], F.lit(2))).otherwise(state["rest"]).alias("rest"),
        )

    start = F.struct(F.lit("").alias("out"), canonical.alias("rest"))
    spaced = F.aggregate(F.split(original, ""), start, fill, lambda state: F.concat(state["out"], state["rest"]))
    return (
        F.when(kind.isin("phone", "number"), spaced)
        .when(kind.isin(*_NAMES) & (F.length(original) == 1), F.upper(F.left(canonical, F.lit(1))))
        .when(original == F.lower(original), canonical)
        .when(original == F.upper(original), F.upper(canonical))
        .when(kind.isin(*_NAMES), F.initcap(canonical))
        .otherwise(canonical)
    )


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """``kind, value, surrogate`` for distinct ``entities(kind, value)``; no two surrogates of a kind are equal.

    Of entities that share a surrogate the smallest keeps it and the others try again, as does any whose surrogate is
    itself an entity. The loop ends when every entity has a surrogate of its own.
    """
    ensure_checkpoint_dir(entities.sparkSession)
    trial = entities.select("kind", "value").distinct().withColumn("attempt", F.lit(0))
    while True:
        made = trial.withColumn("surrogate", _surrogate(F.col("kind"), F.col("value"), F.col("attempt"), key)).checkpoint()
        first = made.groupBy("kind", "surrogate").agg(F.min("value").alias("first"))
        real = made.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        checked = made.join(first, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
        again = (F.col("value") != F.col("first")) | F.col("real").isNotNull()
        checked = checked.select("kind", "value", "attempt", "surrogate", again.alias("again")).checkpoint()
        if checked.filter("again").isEmpty():
            return made.select("kind", "value", "surrogate")
        trial = checked.select("kind", "value", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def replace_personal_data(
    docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``<id_col>, <text_col>, n_replaced``, the text with surrogates for all ``ENTITIES``.

    A surname found after a title is also replaced where it stands alone in the same text; ``n_replaced`` does not count
    these mentions. The same key and corpus give the same surrogates. Texts without personal data are returned as they are, null and
    empty ones too. Rows without an id and repeated rows are treated like any others. Other columns are ignored; an empty
    table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    text = F.col("text")
    possible = text.rlike("[0-9@=:]")
    for title in _TITLE_PARTS:
        possible = possible | text.contains(title)
    touched = F.coalesce(possible & text.rlike(_ANY), F.lit(False))
    found = texts.filter(touched).withColumn("row", F.monotonically_increasing_id()).checkpoint()

    each = found.select("row", F.posexplode(F.regexp_extract_all("text", F.lit(_ANY), F.lit(0))).alias("at", "found"))
    each = each.withColumn("kind", _kind(F.col("found")))
    each = each.withColumn("head", F.regexp_extract("found", f"^(?:{_SECRET}|{_WOMAN}|{_MAN})|^", 0))
    # Each part of a name is an entity of its own, so a surname keeps its surrogate with and without a first name.
    rest, named = F.substr("found", F.length("head") + 1), F.col("kind").isin("woman", "man")
    parts = F.when(named, F.regexp_extract_all(rest, F.lit(_PART), F.lit(0))).otherwise(F.array(rest))
    # A first part that another follows is a given name, and tells the gender. All others are surnames, shared by a family.
    follows = F.get(parts, F.lit(1))
    each = each.withColumn("given", follows.isNotNull() & ~follows.startswith("-"))
    each = each.select("row", "at", "kind", "head", "given", F.posexplode(parts).alias("part", "piece"))
    before = F.when(named, F.regexp_extract("piece", f"^[^{_LETTER}]*", 0)).otherwise("")
    each = each.withColumn("head", F.concat(F.when(F.col("part") == 0, F.col("head")).otherwise(""), before))
    each = each.withColumn("original", F.substr("piece", F.length(before) + 1))
    surname = named & ~((F.col("part") == 0) & F.coalesce("given", F.lit(False)))
    each = each.withColumn("kind", F.when(surname, "surname").otherwise(F.col("kind")))
    each = each.withColumn("value", _canonical(F.col("kind"), F.col("original")))
    table = surrogate_table(each, key)
    new = F.concat("head", _formatted(F.col("original"), F.col("surrogate"), F.col("kind")))

    def in_order(place: str, text: Column) -> Column:
        return F.transform(F.sort_array(F.collect_list(F.struct(place, text.alias("new")))), lambda x: x["new"])

    mention = F.when((F.col("kind") == "surname") & (F.length("original") > 1), F.struct("original", _formatted(F.col("original"), F.col("surrogate"), F.col("kind"))))
    whole = each.join(table, ["kind", "value"]).groupBy("row", "at").agg(
        F.array_join(in_order("part", new), "").alias("new"), F.collect_set(mention).alias("surnames")
    )
    fresh = whole.groupBy("row").agg(
        in_order("at", F.col("new")).alias("news"), F.array_distinct(F.flatten(F.collect_list("surnames"))).alias("surnames")
    )
    known = F.map_from_entries("surnames")

    def without_names(gap: Column) -> Column:
        """The text between entities, with the surnames of this text replaced where they stand without a title."""
        words = F.regexp_extract_all(gap, F.lit(rf"[{_LETTER}]+|[^{_LETTER}]+"), F.lit(0))
        return F.array_join(F.transform(words, lambda word: F.coalesce(F.try_element_at(known, word), word)), "")

    between = F.split("text", _ANY, -1)
    between = F.when(F.size("surnames") > 0, F.transform(between, without_names)).otherwise(between)
    woven = F.zip_with(between, "news", lambda gap, word: F.concat(gap, F.coalesce(word, F.lit(""))))
    replaced = found.join(fresh, "row").select("id", F.array_join(woven, "").alias("text"), F.size("news").alias("n_replaced"))
    untouched = texts.filter(~touched).withColumn("n_replaced", F.lit(0))
    return replaced.union(untouched).withColumnsRenamed({"id": id_col, "text": text_col})
