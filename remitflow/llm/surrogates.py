"""Replacing personal data and secrets by made-up values of the same form.

Each detected value gets a replacement derived from a secret key and the value
itself, so one value has one replacement everywhere.  Letters stay letters of
their script and case, digits stay digits, separators stay, and the parts that
carry the kind of value (a title, the last letter of a name with its gender, a
card's or number's first digit, a top-level domain) are kept.  Two values never
share a replacement, and no replacement is another real value.

Names are replaced word by word, so a person is the same one with or without a first
name or title, and also where a document later uses a word of the name alone.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitflow.llm.batches import saved
from remitflow.sources import tables


class Kind(NamedTuple):
    """How values of one kind look, and the parts at either end that a replacement keeps."""

    pattern: str
    head: str = "^"
    tail: str = "$"


_TITLES = "Mrs?|Ms|Miss|Dr|Herr|Frau|Señora?|Monsieur|Madame|Mme|Signora?|Господин|Госпожа"

#: In order of precedence.
KINDS = {
    "secret": Kind(
        r"(?<![\p{L}\p{N}])(?:[Pp]assword|[Pp]asswd|[Ss]ecret|[Tt]oken|[Aa]pi[_-]?[Kk]ey)\s{0,3}[=:]\s{0,3}[\"']?[^\s\"']{6,}",
        head=r"^[^=:]*[=:]\s*[\"']?",
    ),
    "email": Kind(
        r"(?<![^\s<>()\[\],;:\"'])[^\s@<>()\[\],;:\"']++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}", tail=r"\.\p{L}+$"
    ),
    "access_key": Kind(r"(?<!\w)A[KS]IA[A-Z0-9]{16}(?!\w)", head="^A[KS]IA"),
    "bank_account": Kind(r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)", head="^[A-Z]{2}"),
    "ip_address": Kind(r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)"),
    "card": Kind(r"(?<!\w)(?:\d{4}(?:[ -]\d{4}){3}|\d{13,19})(?!\w)", head=r"^\d"),
    "social_security": Kind(r"(?<!\w)\d{3}-\d{2}-\d{4}(?!\w)"),
    "phone": Kind(
        r"(?<!\w)(?:\+\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]?\d{3}[ .-]\d{4}(?!\w)|(?<!\w)\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,5}(?!\w)",
        head=r"^\(?\+?\d",
    ),
    "name": Kind(rf"(?<!\p{{L}})(?:{_TITLES})\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?", tail=r"\p{L}$"),
}
ANY_KIND = "|".join(f"(?:{k.pattern})" for k in KINDS.values())

_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "абвгдеёжзийклмнопрстуфхцчшщъыьэюя", "αβγδεζηθικλμνξοπρστυφχψω")
_MAX_ATTEMPTS = 50
#: After every so many attempts a replacement is one character longer, as short forms may be used up.
_LONGER_EVERY = 4
_WORD_EDGE = r"(?<=\p{L})(?!\p{L})|(?<!\p{L})(?=\p{L})"


def _kind_of(value: Column) -> Column:
    out = F.lit(None).cast("string")
    for kind, form in reversed(KINDS.items()):
        out = F.when(value.rlike(f"^(?:{form.pattern})$"), kind).otherwise(out)
    return out


def _plain(kind: Column, value: Column) -> Column:
    """The value without case and separators, the same for all its spellings."""
    return F.when(kind == "ip_address", value).otherwise(F.lower(F.regexp_replace(value, r"[^\p{L}\p{N}]", "")))


def _swap_char(char: Column, random: Column) -> Column:
    """Another character of the same script and case; signs stay."""
    low = F.lower(char)
    out = F.when(char.rlike(r"\p{L}"), F.substring(F.lit(_ALPHABETS[1]), random % 26 + 1, F.lit(1))).otherwise(low)
    for letters in _ALPHABETS:
        at = F.instr(F.lit(letters), low)
        out = F.when(at > 0, F.substring(F.lit(letters), (at - 1 + random) % len(letters) + 1, F.lit(1))).otherwise(out)
    return F.when(char == low, out).otherwise(F.upper(out))


def surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The replacement of ``value`` under ``key``; each ``attempt`` gives another one."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, _plain(kind, value), attempt.cast("string")), 512)

    def random(i: Column) -> Column:
        return F.conv(F.substring(digest, i % 64 * 2 + 1, F.lit(2)), 16, 10).cast("int")

    head = tail = F.lit("")
    for name, form in KINDS.items():
        head = F.when(kind == name, F.regexp_extract(value, form.head, 0)).otherwise(head)
        tail = F.when(kind == name, F.regexp_extract(value, form.tail, 0)).otherwise(tail)
    more = F.when(kind == "name", F.lower(tail)).when(kind.isin("email", "secret", "access_key"), "a").otherwise("0")
    middle = F.concat(
        F.substring(value, F.length(head) + 1, F.length(value) - F.length(head) - F.length(tail)),
        F.repeat(more, F.floor(attempt / _LONGER_EVERY).cast("int")),
    )

    def swap(char: Column, i: Column) -> Column:
        # Numbered without separators, so that all spellings of a value change alike.
        place = F.length(F.regexp_replace(F.substring(middle, F.lit(1), i), r"[^\p{L}\p{N}]", ""))
        return _swap_char(char, random(place))

    address = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: random(i).cast("string")), ".")
    return F.when(kind == "ip_address", address).otherwise(
        F.concat(head, F.array_join(F.transform(F.split(middle, ""), swap), ""), tail)
    )


def _attempts(values: DataFrame, key: str) -> DataFrame:
    """kind and plain form of the values whose first replacement is taken, with the attempt that is free."""
    spark = values.sparkSession
    known = saved(
        spark,
        values.groupBy("kind", "plain").agg(F.min("value").alias("value")).withColumn("attempt", F.lit(0)),
        "personal-values",
    )
    for _ in range(_MAX_ATTEMPTS):
        made = known.withColumn("made", _plain(F.col("kind"), surrogate(F.col("kind"), F.col("value"), F.col("attempt"), key)))
        first = F.row_number().over(Window.partitionBy("kind", "made").orderBy("attempt", "plain")) == 1
        real = known.select("kind", F.col("plain").alias("made"), F.lit(True).alias("real"))
        checked = saved(
            spark,
            made.withColumn("first", first)
            .join(real, ["kind", "made"], "left")
            .withColumn("taken", ~F.col("first") | F.col("real").isNotNull())
            .select("kind", "plain", "value", (F.col("attempt") + F.col("taken").cast("int")).alias("attempt"), "taken"),
            "checked-values",
        )
        known = checked.drop("taken")
        if checked.where("taken").isEmpty():
            # Saved, so that Spark sees how few there are.
            return saved(spark, known.where("attempt > 0").select("kind", "plain", "attempt"), "later-attempts")
    raise ValueError("too many values of one form to give each its own replacement")


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal data and secrets in ``text`` replaced, plus n_replaced and kinds.

    kinds lists the distinct kinds found, sorted and comma-joined.  The same value
    (in any case and spacing) and the same word of a name get the same replacement in every
    document, different ones different ones.  A name is found by its title; from then on its
    words count as names in the whole document, also where they mean something else.
    Replacements grow longer where all short ones are taken.  Who lacks ``key`` cannot derive a
    replacement.  A null text stays null; texts without such values are unchanged.
    """
    documents = documents.drop("n_replaced", "kinds")
    row_key = F.xxhash64("doc_id", "text")
    found = (
        documents.select(row_key.alias("row_key"), F.regexp_extract_all("text", F.lit(ANY_KIND), 0).alias("values"))
        .where(F.size("values") > 0)
        .dropDuplicates(["row_key"])
        .select("row_key", F.posexplode("values").alias("place", "whole"))
        .withColumn("kind", _kind_of(F.col("whole")))
        .withColumn("title", F.when(F.col("kind") == "name", F.regexp_extract("whole", r"^\S+ ", 0)).otherwise(""))
        .withColumn("parts", F.when(F.col("kind") == "name", F.split(F.substring("whole", F.length("title") + 1, F.length("whole")), " ")).otherwise(F.array("whole")))
        .select("row_key", "place", "kind", "title", F.posexplode("parts").alias("part", "value"))
        .withColumn("plain", _plain(F.col("kind"), F.col("value")))
    )
    found = saved(documents.sparkSession, found, "found-values")
    later = _attempts(found, key)
    attempt = F.coalesce("attempt", F.lit(0))
    swaps = (
        found.join(later, ["kind", "plain"], "left")
        .withColumn("swap", surrogate(F.col("kind"), F.col("value"), attempt, key))
        .groupBy("row_key", "place", "kind", "title")
        .agg(F.sort_array(F.collect_list(F.struct("part", "swap", "value"))).alias("parts"))
        .withColumn("swap", F.concat("title", F.array_join("parts.swap", " ")))
        .withColumn("names", F.when(F.col("kind") == "name", F.transform("parts", lambda p: F.struct(p["value"], p["swap"]))))
        .groupBy(F.col("row_key").alias("swap_key"))
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "swap", "kind"))).alias("swaps"),
            F.map_from_entries(F.array_distinct(F.flatten(F.collect_list("names")))).alias("names"),
        )
    )
    swapped, names = swaps["swaps"], swaps["names"]

    def without_names(rest: Column) -> Column:
        words = F.transform(F.split(rest, _WORD_EDGE), lambda word: F.coalesce(F.try_element_at(names, word), word))
        return F.when(F.size(names) == 0, rest).otherwise(F.array_join(words, ""))

    joined = F.array_join(
        F.transform(
            F.arrays_zip(F.split("text", ANY_KIND).alias("rest"), swapped["swap"].alias("swap")),
            lambda x: F.concat(without_names(x["rest"]), F.coalesce(x["swap"], F.lit(""))),
        ),
        "",
    )
    return documents.join(swaps, row_key == swaps["swap_key"], "left").select(
        *[
            F.when(swapped.isNull(), F.col("text")).otherwise(joined).alias("text") if c == "text" else documents[c]
            for c in documents.columns
        ],
        F.coalesce(F.size(swapped), F.lit(0)).cast("long").alias("n_replaced"),
        F.coalesce(F.array_join(F.array_sort(F.array_distinct(swapped["kind"])), ","), F.lit("")).alias("kinds"),
    )


def documents_without_personal_data(spark: SparkSession, tables_dir: str, key: str = "remitflow") -> DataFrame:
    """All documents with replaced personal data.  Give a ``key`` of your own."""
    cleaned = replace_personal_data(tables.read_table(spark, tables_dir, "documents"), key)
    return cleaned.select("doc_id", "text", "n_replaced", "kinds")
