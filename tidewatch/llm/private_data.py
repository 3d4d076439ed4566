"""Replacement of personal data and secrets by surrogates.

A surrogate looks like what it stands for: digits for digits, letters of the same script and case,
valid check digits, and names of the same gender. It depends only on a key and the entity, so all
mentions of an entity get the same surrogate, in every document and however they are written: numbers
are known by their digits, people by each part of their name. Surrogates are checked against each
other and against the real entities; on a collision all but one entity get another.

People are found by a title before their name. All parts of that name are then replaced wherever they
are in the text.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.session import stage_table

_MALE = "Mr|Herr|Monsieur|Señor|г-н"
_FEMALE = "Mrs|Ms|Miss|Frau|Madame|Señora|г-жа"
_LABEL = r"(?i:password|passwd|secret|api_key|token)[\"']?\s{0,3}[=:]\s{0,3}"
#: What each kind of entity looks like. The first that matches at a place counts. Groups repeat a bounded
#: number of times, as matching goes one level deeper for each.
KINDS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+){1,30}",
    "secret": rf"(?<=[\"'])(?<={_LABEL}[\"'])[^\"'\r\n]{{6,}}(?=[\"'])|(?<=[=:\s\"'])(?<={_LABEL}[\"']?)[^\s\"',;]{{6,}}"
              r"|\bAKIA[0-9A-Z]{16}\b|\b(?=[0-9a-fA-F]*[0-9])[0-9a-fA-F]{32,}\b",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)",
    "card": r"(?<!\d)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
    "phone": r"(?<![\d\w])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)"
             r"|(?<![\d\w])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)|(?<![\d\w.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d-])",
    "national_id": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
}
_ANY = "|".join(f"(?:{p})" for p in KINDS.values())
_PARTICLE = r"(?:(?:Dr|Prof)\.?|(?i:van|von|vom|zu|zur|der|den|de|la|las|los|del|di|da|dos|du|le|ten|ter|bin|ibn|al|el|y))"
#: A part of a name, with inner capitals, hyphens and apostrophes, but without a possessive s.
_PART = r"\p{Lu}(?:['’-](?!s\b))?[\p{L}\p{M}]+(?:['’-](?!s\b)[\p{L}\p{M}]+){0,9}"
_NAME = rf"(?:{_PARTICLE} |\p{{Lu}}(?:\. ?| )|{_PART} ){{0,30}}{_PART}"
#: What every entity has; texts without it aren't searched.
_HINT = rf"[@0-9]|\b(?:{_MALE}|{_FEMALE})\b|{_LABEL}|AKIA"
#: Endings of surrogate names by kind and script.
ENDINGS = {("man", "latin"): "us", ("woman", "latin"): "na", ("family", "latin"): "",
           ("man", "cyrillic"): "мир", ("woman", "cyrillic"): "на", ("family", "cyrillic"): "енко"}
_SYLLABLES = {"latin": "ba be bo da de do fa ga ka ke la le lo ma me mo na ne no pa ra re ro sa se ta te to va ve wa za",
              "cyrillic": "ба бе бо да де до фа га ка ке ла ле ло ма ме мо на не но па ра ре ро са се та те то ва ве ша за"}


def kind_of(value: Column, before: Column, people: Column) -> Column:
    """The kind of a match, given the text ``before`` it and the names in its text."""
    whole = lambda kind: value.rlike(f"^(?:{KINDS[kind]})$")
    before = F.substring(before, -40, 40)
    return (F.when(whole("email"), "email").when(before.rlike(rf"{_LABEL}[\"']?$"), "secret").when(whole("address"), "address")
            .when(whole("card"), "card").when(whole("national_id"), "national_id").when(whole("phone"), "phone")
            .when(value.rlike(r"^\p{Lu}\.?$"), "initial")
            .when(F.array_contains(people["family"], value), "family")
            .when(F.array_contains(people["woman"], value), "woman").when(F.array_contains(people["man"], value), "man")
            .otherwise("secret"))


def people_in(text: Column) -> Column:
    """Parts of the names that follow a title: ``family`` names, and given names by gender."""
    def names(titles: str) -> Column:
        found = F.regexp_extract_all(text, F.lit(rf"(?<=(?<!\p{{L}})(?:{titles})\.? ){_NAME}"), F.lit(0))
        part = rf"(?<![\p{{L}}\p{{M}}'’-])(?!{_PARTICLE} ){_PART}"
        return F.transform(found, lambda n: F.regexp_extract_all(n, F.lit(part), F.lit(0)))

    men, women = names(_MALE), names(_FEMALE)
    given = lambda people: F.array_distinct(F.flatten(F.transform(people, lambda n: F.slice(n, 1, F.greatest(F.size(n) - 1, F.lit(0))))))
    family = F.array_distinct(F.transform(F.concat(men, women), lambda n: F.try_element_at(n, F.lit(-1))))
    return F.struct(F.array_compact(family).alias("family"), given(women).alias("woman"), given(men).alias("man"))


def _pattern(people: Column) -> Column:
    """What to replace in a text that names ``people``: also each part of their names, and initials before it."""
    every = F.array_join(F.array_distinct(F.concat(people["family"], people["woman"], people["man"])), "|")
    name = F.concat(F.lit("(?:"), every, F.lit(r")(?![\p{L}\p{M}])"))
    start = r"|(?<![\p{L}\p{M}])"
    return F.when(every == "", F.lit(_ANY)).otherwise(F.concat(
        F.lit(_ANY + start), name, F.lit(start + r"\p{Lu}\.(?= ?(?:\p{Lu}\. ?){0,9}"), name, F.lit(")"),
        F.lit("|(?<=(?:"), every, F.lit(r") )\p{Lu}(?= "), name, F.lit(")")))


#: Country codes: one digit, two, or else three.
_COUNTRY = r"^\+ ?(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_FEMALE_ENDING = r"(?<=[оеёи][вн])а$"


def entity_of(kind: Column, mention: Column) -> Column:
    """What all mentions of an entity have in common."""
    return (F.when(kind == "card", F.regexp_replace(mention, r"\D", ""))
            .when(kind == "phone", F.regexp_replace(F.regexp_replace(mention, _COUNTRY, ""), r"\D", ""))
            .when(kind == "family", F.regexp_replace(F.lower(mention), _FEMALE_ENDING, ""))
            .when(kind.isin("email", "man", "woman", "initial"), F.lower(mention)).otherwise(mention))


def like_mention(kind: Column, mention: Column, new: Column) -> Column:
    """An entity's surrogate ``new``, written as the ``mention`` is."""
    country = F.when(kind == "phone", F.regexp_extract(mention, _COUNTRY, 0)).otherwise("")
    rest = F.substring(mention, F.length(country) + 1, F.length(mention))
    count = lambda i: F.length(F.regexp_replace(F.substring(rest, F.lit(1), i + 1), r"\D", ""))
    digits = F.array_join(F.transform(F.split(rest, ""), lambda c, i: F.when(
        c.rlike(r"^\d$"), F.substring(new, count(i), F.lit(1))).otherwise(c)), "")
    name = F.when((kind == "family") & F.lower(mention).rlike(_FEMALE_ENDING), F.concat(new, F.lit("а"))).otherwise(new)
    return (F.when(kind.isin("card", "phone"), F.concat(country, digits))
            .when(kind == "initial", F.concat(F.upper(F.substring(new, 1, 1)), F.substring(mention, 2, 1)))
            .when(kind.isin("family", "man", "woman"), F.when(mention == F.upper(mention), F.upper(name)).otherwise(F.initcap(name)))
            .otherwise(new))


def _first_syllable(value: Column, key: str) -> Column:
    """The same for all names with an initial, so that initials fit the names they stand for."""
    pick = F.pmod(F.xxhash64(F.sha2(F.concat(F.lit(key + "|initial|"), F.substring(value, 1, 1)), 256)), F.lit(32)).cast("int")
    of = lambda script: F.get(F.array(*map(F.lit, _SYLLABLES[script].split())), pick)
    return F.when(value.rlike(r"\p{IsCyrillic}"), of("cyrillic")).otherwise(of("latin"))


def _luhn_digit(digits: Column) -> Column:
    """The check digit that follows ``digits``."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5)).otherwise(d.cast("int")))
    return ((10 - F.aggregate(doubled, F.lit(0).cast("long"), lambda a, d: a + d) % 10) % 10).cast("string")


def surrogate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """The ``attempt``-th surrogate of an entity.

    It has the form of the entity; after some attempts it is longer, in case a short form has no free
    value left. What has no letter or digit gets letters.
    """
    seed = F.concat_ws("|", F.lit(key), kind, F.lit(str(attempt)), value)
    noise = lambda n: F.pmod(F.xxhash64(F.sha2(seed, 256), n), F.lit(1 << 30))

    def same_shape(text: Column, stream: int = 0) -> Column:
        pick = lambda letters, i: F.substring(F.lit(letters), (noise(i + stream) % len(letters) + 1).cast("int"), 1)
        hexadecimal = text.rlike("^[0-9a-fA-F]+$") & (F.length(text) >= 12)
        return F.array_join(F.transform(F.split(text, ""), lambda c, i: (
            F.when(c.rlike("[1-9]"), pick("123456789", i)).when(c == "0", pick("0123456789", i))
            .when(hexadecimal & c.rlike("[a-f]"), pick("abcdef", i)).when(hexadecimal, pick("ABCDEF", i)).when(c.rlike("[a-z]"), pick("abcdefghijklmnopqrstuvwxyz", i))
            .when(c.rlike("[A-Z]"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", i))
            .when(c.rlike(r"\p{IsCyrillic}"), pick("абвгдежзиклмнопрстуфхцчшэюя", i))
            .when(c.rlike(r"\p{L}"), pick("abcdefghijklmnopqrstuvwxyz", i)).otherwise(c))), "")

    def name(script: str) -> Column:
        parts = F.array(*map(F.lit, _SYLLABLES[script].split()))
        more = [F.get(parts, (noise(F.lit(k)) % 32).cast("int")) for k in range(3 + attempt // 4)]
        ending = F.when(kind == "man", ENDINGS["man", script]).when(kind == "woman", ENDINGS["woman", script])
        if script == "cyrillic":
            ending = ending.when(value.rlike("[оеёи][вн]$"), "ов")
        return F.concat(_first_syllable(value, key), *more, ending.otherwise(ENDINGS["family", script]))

    card = F.concat(F.substring(value, 1, 1), same_shape(F.expr("substring(value, 2, length(value) - 2)")))
    named = F.when(value.rlike(r"\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin"))
    octets = F.array_join(F.transform(F.split(value, r"\."), lambda _, i: (noise(i) % 254 + 1).cast("string")), ".")
    # Reserved domains, so that no surrogate is someone's address.
    end = F.substring_index(value, ".", -1)
    domain = F.concat(same_shape(F.regexp_extract(value, "@([^.]*)", 1), 100), F.lit(".example."),
                      F.when(end.isin("com", "net", "org"), end).otherwise("com"))
    longer = max(0, attempt - 3)
    more = F.when(kind.isin("phone", "national_id"), same_shape(F.lit("1" * longer), 500)).otherwise(same_shape(F.lit("a" * longer), 500))
    other = F.when(value.rlike(r"[\p{L}\p{N}]"), value).otherwise(F.regexp_replace(value, "(?s).", "a"))
    return (F.when(kind == "email", F.concat(same_shape(F.substring_index(value, "@", 1)), more, F.lit("@"), domain))
            .when(kind == "address", octets)
            .when(kind == "card", F.concat(card, _luhn_digit(card)))
            .when(kind.isin("man", "woman", "family"), named)
            .when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), same_shape(F.expr("substring(value, 5)")), more))
            .otherwise(F.concat(same_shape(other), more)))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``(kind, value, surrogate)`` for distinct ``entities (kind, value)``, all surrogates distinct."""
    entities = stage_table(entities.distinct(), "private_data")
    left, done, attempt = entities, None, 0
    while True:
        tried = left.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), key, attempt))
        tried = tried.join(entities.select(F.col("value").alias("surrogate")).distinct()
                           .withColumn("real", F.lit(True)), "surrogate", "left")
        if done is not None:
            tried = tried.join(done.select("surrogate", F.lit(True).alias("taken")), "surrogate", "left")
        else:
            tried = tried.withColumn("taken", F.lit(None).cast("boolean"))
        tried = stage_table(tried, "private_data")
        free = tried.where("real IS NULL AND taken IS NULL")
        first = free.groupBy("surrogate").agg(F.min(F.struct("kind", "value")).alias("e"))
        won = first.select("e.kind", "e.value", "surrogate")
        done = stage_table(won if done is None else done.union(won), "private_data")
        left = entities.join(done, ["kind", "value"], "left_anti")
        attempt += 1
        if left.isEmpty():
            return done


def replace_private_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with a surrogate for each entity in ``text``; all else stays as it is.

    Null and empty texts and texts without entities are unchanged, and so is the number of rows.
    ``n_chars`` is set anew where there is one.
    """
    titled = F.col("text").rlike(rf"(?<!\p{{L}})(?:{_MALE}|{_FEMALE})\.? \p{{L}}")
    hit = F.coalesce(F.col("text").rlike(_HINT) & (titled | F.col("text").rlike(_ANY)), F.lit(False))
    # The document stands in a column of its own, beside which no name can clash.
    found = documents.where(hit).select(F.struct(*documents.columns).alias("_row"), "text", F.xxhash64("text").alias("_key"),
                                        people_in(F.when(titled, F.col("text")).otherwise("")).alias("_people"))
    found = stage_table(found.withColumn("_pattern", _pattern(F.col("_people"))).select(
        "_row", "_key", "_people", F.split("text", F.col("_pattern"), -1).alias("_between"),
        F.regexp_extract_all("text", F.col("_pattern"), F.lit(0)).alias("_found")), "private_data")
    mentions = (found.select("_key", "_between", "_people", F.posexplode("_found").alias("at", "mention"))
                .withColumn("kind", kind_of(F.col("mention"), F.get("_between", "at"), F.col("_people")))
                .select("_key", "at", "kind", "mention", entity_of(F.col("kind"), F.col("mention")).alias("value")).distinct())
    mentions = stage_table(mentions, "private_data")
    given = assign_surrogates(mentions.where("kind != 'initial'").select("kind", "value"), key)
    new = F.coalesce("surrogate", _first_syllable(F.col("value"), key))
    per_text = (mentions.join(given, ["kind", "value"], "left")
                .select("_key", "at", like_mention(F.col("kind"), F.col("mention"), new).alias("surrogate")).groupBy("_key")
                .agg(F.sort_array(F.collect_list(F.struct("at", "surrogate"))).alias("_new")))
    text = F.array_join(F.zip_with("_between", F.col("_new.surrogate"),
                                   lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    text = F.when(F.size("_found") > 0, text).otherwise(F.col("_row.text"))
    changed = found.join(per_text, "_key", "left").select(
        *[text.alias("text") if c == "text" else F.col("_row")[c].alias(c) for c in documents.columns])
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return documents.where(~hit).union(changed)


def surrogate_key(spark: SparkSession) -> str:
    """The key in ``spark.tidewatch.surrogateKey``; a new one for each call if none is set, as anyone who
    knows the key can tell which surrogate an entity has."""
    return spark.conf.get("spark.tidewatch.surrogateKey", None) or secrets.token_hex(16)


def documents_without_private_data(spark, tables_dir: str) -> DataFrame:
    """All ``documents`` with surrogates for personal data and secrets."""
    return replace_private_data(spark.read.parquet(f"{tables_dir}/documents.parquet"), surrogate_key(spark))
