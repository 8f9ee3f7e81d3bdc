"""Private details replaced by keyed surrogates, in DataFrame functions only.

Found are e-mail addresses, international and national phone numbers, IPv4 and IPv6
addresses, long digit strings such as card numbers, identity and account numbers,
hexadecimal secrets, access keys, and names after a title.  A surrogate keeps
the kind, the script, upper and lower case and the punctuation of what it replaces;
a name keeps its title and takes a given name of that title's gender.  Given names and
surnames have surrogates of their own, which also replace them where the document
repeats them without a title.  One detail has
one surrogate in all documents, and two details never share one, nor is a surrogate
some other detail of the corpus: candidates that collide are drawn anew.

Defined cases: addresses in mixed case get surrogates in lower case; a null text stays null; texts without details stay as they are; rows
without an id and rows that repeat an id are replaced like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meltflow.llm.frames import settled, with_once

#: Titles before a name, by gender.
MALE_TITLES = ["Mr", "Sir", "Lord", "Herr", "Monsieur", "Señor", "Sr", "Господин"]
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Lady", "Mme", "Mlle", "Sra", "Госпожа"]
NEUTRAL_TITLES = ["Dr", "Doctor", "Prof", "Professor", "Mx", "Docteur", "Доктор", "Профессор"]
#: Given names by gender and script.
GIVEN_NAMES = {
    ("male", "latin"): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Jonas"],
    ("female", "latin"): ["Anna", "Bella", "Clara", "Diana", "Emma", "Flora", "Helena", "Julia"],
    ("male", "cyrillic"): ["Антон", "Борис", "Виктор", "Егор", "Иван", "Олег", "Павел", "Роман"],
    ("female", "cyrillic"): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Юлия"],
}
#: Titles, then initials, then one or two names.
TITLE = r"(?:(?:%s)\.? )+" % "|".join(MALE_TITLES + FEMALE_TITLES + NEUTRAL_TITLES)
NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{L}*\p{Ll}(?!\p{L})(?:-\p{Lu}\p{Ll}+)*"
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+",
    "secret": r"(?<![0-9A-Za-z])(?:(?=[a-f]*\d)[0-9a-f]{32,128}|(?=[A-F]*\d)[0-9A-F]{32,128})(?![0-9A-Za-z])",
    "key": r"(?<![\p{L}\d])(?:[A-Za-z]{2,6}[-_](?:[a-z]{2,8}[-_])?)?(?:(?=[A-Za-z]*\d)(?=[a-z\d]*[A-Z])[A-Za-z\d]{20,128}"
    r"|(?=[A-Za-z/+]*\d)(?=[a-z\d/+]*[A-Z])(?=[A-Z\d/+]*[a-z])[A-Za-z\d/+]{40})(?![\p{L}\d/+])",
    "number": r"(?<![\w+])\d(?:[ -]?\d){12,18}(?!\w)",
    "identity": r"(?<![\w-])(?:\d{3}-\d{2}-\d{4}|[A-Z]{2} ?\d{2} ?\d{2} ?\d{2} ?[A-D]|\d{8}-?[A-Z]|[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?)(?![\w-])",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\w)"
    r"|(?<![\w+.-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
    r"|(?<![\w+.-])(?!\d\d[ /-]\d\d[ /-]\d{4}(?!\d))(?=\(?0(?:[ )/-]{0,2}\d){8})\(?0\d{1,4}\)?(?:[ /-]{0,2}\d{2,8}){1,4}(?!\w)",
    "ip": r"(?<![\w.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\w)",
    "ipv6": r"(?<![\w:])(?:(?:[\da-fA-F]{1,4}:){7}[\da-fA-F]{1,4}|(?=[a-fA-F:]*\d)(?=[\da-fA-F:]*::)[\da-fA-F]{1,4}(?:::?[\da-fA-F]{1,4}){1,6}(?:::)?|(?=[a-fA-F]*\d)[\da-fA-F]{1,4}(?::[\da-fA-F]{1,4}){0,6}::)(?![\w:])",
    "name": rf"(?<!\p{{L}}){TITLE}(?:\p{{Lu}}\. ?)*{NAME}(?: {NAME})?",
}
#: No detail starts within a word of plain Latin letters or with a character not listed here; most places fail on that alone.
ANY_DETAIL = r"(?<![A-Za-z])(?=[\w.+/(\p{Lu}-])(?:%s)" % "|".join(f"(?:{p})" for p in PATTERNS.values())
ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "абвгдежзиклмнопрстуфхцчшэюя", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"]


#: What a phone number keeps: its country code, or the zero before an area code.
COUNTRY = r"^(?:\+\d{1,3}|\(?0)"
#: Draws for one detail before the space of its format counts as used up.
MAX_ATTEMPTS = 60


def _kind(detail: Column) -> Column:
    kind = F.lit("name")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(detail.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _surrogate(key: str) -> Column:
    """A replacement for the columns kind, detail and attempt, from their keyed digest."""
    kind, detail = F.col("kind"), F.col("detail")

    def drawn(i: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), kind, detail, F.col("attempt"), F.floor(i / 16)), 256)
        return F.conv(F.substring(digest, (4 * (i % 16) + 1).cast("int"), F.lit(4)), 16, 10).cast("int")

    def written(text: Column, alphabets: list[str]) -> Column:
        def letter(old: Column, i: Column) -> Column:
            new = old
            for a in alphabets:
                at = (drawn(i + 1) % len(a) + 1).cast("int")
                new = F.when(F.instr(F.lit(a), old) > 0, F.substring(F.lit(a), at, F.lit(1))).otherwise(new)
            return new

        return F.array_join(F.transform(F.split(text, ""), letter), "")

    longer = F.repeat(F.lit("e"), F.floor(F.col("attempt") / 4).cast("int"))
    top_domain = F.regexp_extract(detail, r"\.[\w-]+$", 0)
    country = F.regexp_extract(detail, COUNTRY, 0)
    prefix = F.regexp_extract(detail, r"^(?:[A-Za-z]{2,6}[-_](?:[a-z]{2,8}[-_])?)?", 0)
    script = F.when(detail.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    gender = F.when(kind == "given, female", "female").when(kind == "given, male", "male")
    gender = F.coalesce(gender, F.when(drawn(F.lit(1)) % 2 == 0, "female").otherwise("male"))
    given = F.lit("")
    for (g, s), names in GIVEN_NAMES.items():
        chosen = F.element_at(F.array(*map(F.lit, names)), (drawn(F.lit(0)) % len(names) + 1).cast("int"))
        given = F.when((gender == g) & (script == s), chosen).otherwise(given)
    ending = F.when(script == "cyrillic", F.repeat(F.lit("а"), F.floor(F.col("attempt") / 4).cast("int"))).otherwise(
        F.repeat(F.lit("a"), F.floor(F.col("attempt") / 4).cast("int"))
    )
    given = F.concat(given, written(ending, ALPHABETS))
    octets = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (drawn(i) % 254 + 1).cast("string"))
    return (
        F.when(kind == "email", F.concat(longer, written(F.regexp_replace(detail, r"\.[\w-]+$", ""), ALPHABETS), top_domain))
        .when(kind == "phone", F.concat(country, written(F.regexp_replace(detail, COUNTRY, ""), ALPHABETS)))
        .when(kind == "ip", F.array_join(octets, "."))
        .when(kind == "secret", written(detail, ["0123456789abcdef"]))
        .when(kind == "ipv6", written(detail, ["0123456789abcdef"]))
        .when(kind == "key", F.concat(prefix, written(F.substring(detail, F.length(prefix) + 1, F.length(detail)), ALPHABETS)))
        .when(kind.isin("number", "identity"), written(detail, ALPHABETS))
        .when(kind.startswith("given"), given)
        .otherwise(F.concat(written(detail, ALPHABETS), longer))
    )


def assign_surrogates(details: DataFrame, key: str) -> DataFrame:
    """``(kind, detail, surrogate)`` for the distinct rows of ``(kind, detail)``."""
    originals = settled(details.distinct())
    pending, done = originals.withColumn("attempt", F.lit(0)), None
    for _ in range(MAX_ATTEMPTS):
        drawn = settled(pending.withColumn("surrogate", _surrogate(key)))
        free = (
            drawn.join(drawn.groupBy("surrogate").agg(F.min("detail").alias("detail")), ["surrogate", "detail"])
            .join(originals.select(F.col("detail").alias("surrogate")), "surrogate", "left_anti")
            .select("kind", "detail", "surrogate")
        )
        if done is not None:
            free = free.join(done, "surrogate", "left_anti")
        free = settled(free)
        done = free if done is None else done.unionByName(free)
        pending = settled(drawn.join(free, "detail", "left_anti").select("kind", "detail", (F.col("attempt") + 1).alias("attempt")))
        if pending.isEmpty():
            return done
    raise RuntimeError(f"no free surrogates left after {MAX_ATTEMPTS} draws, for example for a {pending.first().kind}")


def _name_parts(mentions: DataFrame) -> DataFrame:
    """``(_id, kind, detail)``: each given name and surname of a document once, with one kind."""
    title = F.regexp_extract("written", f"^{TITLE}", 0)
    has = lambda titles: title.rlike(r"(?<!\p{L})(?:%s)(?!\p{L})" % "|".join(titles))
    given = F.when(has(FEMALE_TITLES), "given, female").when(has(MALE_TITLES), "given, male").otherwise("given, unknown")
    parts = F.split(F.regexp_replace("written", rf"^{TITLE}(?:\p{{Lu}}\. ?)*", ""), " ")
    kinds = F.transform(parts, lambda p, i: F.struct(F.when(i < F.size(parts) - 1, given).otherwise("surname").alias("kind"), p.alias("detail")))
    return mentions.select("_id", F.inline(kinds)).groupBy("_id", "detail").agg(F.min("kind").alias("kind")).select("_id", "kind", "detail")


def replace_private_details(
    docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text", count_col: str = "n_replaced"
) -> DataFrame:
    """``docs`` with surrogates in the text and the number of replacements in ``count_col``."""
    columns = [c for c in docs.columns if c != count_col]
    text = F.col(f"`{text_col}`")
    found = F.regexp_extract_all(text, F.lit(ANY_DETAIL), F.lit(0))
    may_have = text.rlike("[0-9@]")
    for title in MALE_TITLES + FEMALE_TITLES + NEUTRAL_TITLES:
        may_have = may_have | F.contains(text, F.lit(title))
    has_detail = F.coalesce(may_have, F.lit(False))
    texts = docs.select(*(F.col(f"`{c}`") for c in columns))
    shared_case = lambda d: F.when(_kind(d).isin("email", "secret", "ipv6"), F.lower(d)).otherwise(d)
    # Kept, as names, surrogates and the table of each document all read them, and the search is costly.
    mentions = settled(
        texts.where(has_detail)
        .select(F.col(f"`{id_col}`").alias("_id"), F.explode(F.array_distinct(found)).alias("written"))
        .select("_id", "written", _kind(F.col("written")).alias("kind"), shared_case(F.col("written")).alias("detail"))
    )
    names = _name_parts(mentions.where("kind = 'name'"))
    mentions = mentions.where("kind <> 'name'")
    surrogates = assign_surrogates(mentions.select("kind", "detail").unionByName(names.select("kind", "detail")), key)
    shouted = (F.col("written") != F.col("detail")) & (F.col("written") == F.upper("written"))
    in_case = F.when(shouted, F.upper("surrogate")).otherwise(F.col("surrogate"))
    is_name = F.col("kind").startswith("given") | (F.col("kind") == "surname")
    assigned = F.col("surrogate").isNotNull()
    known = (
        mentions.unionByName(names.withColumn("written", F.col("detail")))
        .join(surrogates, ["kind", "detail"], "left")
        .groupBy("_id")
        .agg(
            F.map_from_entries(F.collect_set(F.when(assigned, F.struct("written", in_case.alias("surrogate"))))).alias("_known"),
            F.array_join(F.reverse(F.array_sort(F.collect_set(F.when(assigned & is_name, F.col("written"))))), "|").alias("_names"),
        )
    )
    # Only documents with mentions are searched again.
    mentioned = F.col("_known").isNotNull()
    pieces = texts.where(has_detail).join(known, F.col(f"`{id_col}`").eqNullSafe(F.col("_id")), "left")
    pieces = with_once(pieces, "_found", F.when(mentioned, found).otherwise(F.array().cast("array<string>")))
    pieces = with_once(pieces, "_between", F.when(mentioned, F.split(text, ANY_DETAIL, -1)).otherwise(F.array(text)))
    found, between = F.col("_found"), F.col("_between")
    looked_up = lambda a, b: F.concat(a, F.coalesce(F.try_element_at(F.col("_known"), b), b, F.lit("")))
    any_name = F.concat(F.lit(r"(?<!\p{L})(?:"), "_names", F.lit(r")(?!\p{L})"))
    again = F.concat(any_name, F.lit("(?: "), any_name, F.lit(")*"))
    has_names = F.col("_names") != ""
    n_again = F.when(has_names, F.regexp_count(F.array_join(between, "\n"), again)).otherwise(0)
    changed = pieces.withColumn(count_col, (F.size(found) + F.coalesce(n_again, F.lit(0))).cast("long")).withColumn(
        text_col, F.array_join(F.zip_with(between, found, looked_up), "")
    )
    named = F.array_join(F.zip_with(F.split(text, any_name, -1), F.regexp_extract_all(text, any_name, F.lit(0)), looked_up), "")
    changed = changed.withColumn(text_col, F.when(has_names, named).otherwise(text)).select(*(F.col(f"`{c}`") for c in columns), count_col)
    return texts.where(~has_detail).withColumn(count_col, F.lit(0).cast("long")).unionByName(changed)
