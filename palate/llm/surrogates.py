"""Replacement of personal data by surrogates of the same kind.

Every address, number, name or secret found gets a replacement drawn from a keyed hash, so
one entity has one surrogate in all documents, and nobody without the key can go back.
A surrogate keeps the kind and format of what it replaces: phone and card numbers their
layout and first digit, mail addresses their shape, names their form of address, gender,
script and number of words.  Names are replaced word by word, so relatives still share a
surname.  Where a text names somebody with a title, it is also searched for that name without
title and for its single words.  Surrogates are checked over the whole corpus: two entities
never share one, and none is an entity that really occurs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.llm.store import stored
from palate.sources.tables import read_table

FEMALE_TITLES = r"(?:Mrs|Ms|Miss|Frau|Mme|Madame|Señora|Sra|г-жа|госпожа)"
MALE_TITLES = r"(?:Mr|Herr|Monsieur|Señor|Sr|г-н|господин)"
OTHER_TITLES = r"(?:Dr|Prof|Professor|Judge|Rev|Mx)"
_TITLE = rf"(?:{FEMALE_TITLES}|{MALE_TITLES}|{OTHER_TITLES})\.? "
_NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{L}+(?:['’-]\p{Lu}\p{L}++)*+"  # Lee, O'Brien, Núñez-Gil

_CARD = r"\d{4}(?:[ -]?\d{4}){3}(?!\d)"
_IP = r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
# A digit of a phone number; a group has two or more, and is not the start of the next entity.
_DIGIT = rf"(?:(?<=\d)[ /-](?=\d\d))?(?!{_IP}|{_CARD})\d"
_DATE = r"\d\d[/-]\d\d[/-]\d{2,4}(?![/-]?\d)"
_PHONES = [
    r"(?:\+\d{1,3}[ .-]?|1[ .-])?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",  # (555) 382-4410, 555-382-4410
    rf"\+\d{{1,3}}[ -]?(?:\(\d{{1,5}}\)[ -]?|\d[ -])?\d(?:{_DIGIT}){{5,12}}(?!\d)",  # +49 30 1234567, +15235551055
    rf"(?!{_DATE})0(?:{_DIGIT}){{8,13}}(?!\w)",  # 030 1234567, 01 23 45 67 89
    r"1?[2-9]\d\d[2-9]\d{6}(?!\w|\.\d)",  # 5553824410
]

_HEX = "[0-9a-fA-F]{1,4}"
_NUMBERS = ["card", "phone", "social security"]  # kinds that only their digits tell apart

# Kinds in the order they are tried; each pattern matches a whole mention.  Unbounded groups are
# possessive: Java recurses into others, which very long runs would turn into a stack overflow.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"(?<!\w)[0-9a-fA-F]{32,64}(?!\w)",
    "token": r"(?<!\w)(?:A[KS]IA[0-9A-Z]{16}|gh[oprsu]_[A-Za-z0-9]{36,255})(?!\w)",
    "iban": r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "ipv6": rf"(?<![\w:.])(?:(?:{_HEX}:){{7}}{_HEX}|(?=[a-fA-F:]*+\d)(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![\w:])",
    "social security": r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
    "card": rf"(?<![\d.]){_CARD}",
    "ip": rf"(?<![\d.]){_IP}",
    "phone": rf"(?<![\w+])(?<!\d[.-])(?:{'|'.join(_PHONES)})",
    "name": rf"(?<!\p{{L}}){_TITLE}{_NAME}(?: {_NAME})?",
}
ANY_ENTITY = "|".join(PATTERNS.values())
# Words of names that mean nobody when they stand alone.
_PARTICLES = "al da das de del den der di do dos du el la las le les los san van von".split()

_SYLLABLES = {
    "latin": "ba be co da el fa go hi ja ka le mo na or pe ri".split(),
    "cyrillic": "ба ве го да ел жа зо ки ла ме но ор пе ри са то".split(),
}
_ENDINGS = {"latin": {"female": "na", "male": "ton"}, "cyrillic": {"female": "на", "male": "тон"}}


def _number(digest: Column, at: Column | int) -> Column:
    """A number from 0 to 255 out of two hexadecimal digits of a digest."""
    start = F.lit(at) if isinstance(at, int) else at
    return F.conv(F.substr(digest, start * 2 % 62 + 1, F.lit(2)), 16, 10).cast("int")


def _same_shape(text: Column, digest: Column) -> Column:
    """`text` with other letters and digits in place of its own."""
    def change(c: Column, i: Column) -> Column:
        n = _number(digest, i)
        return (F.when(c.rlike("^[0-9]$"), (n % 10).cast("string"))
                .when(c.rlike(r"^\p{L}$"), F.char((97 + n % 26).cast("long"))).otherwise(c))
    return F.array_join(F.transform(F.split(text, ""), change), "")


def _name(digest: Column, script: str) -> Column:
    """One word of a name: three syllables, and one more at every further attempt, so that
    free words never run out.  Given names show their gender."""
    syllables = F.array(*map(F.lit, _SYLLABLES[script]))
    pick = lambda i: F.element_at(syllables, _number(digest, i) % len(_SYLLABLES[script]) + 1)
    ending = F.coalesce(*[F.when(F.col("role") == role, end) for role, end in _ENDINGS[script].items()], F.lit(""))
    return F.initcap(F.concat(F.array_join(F.transform(F.sequence(F.lit(0), F.col("attempt") + 2), pick), ""), ending))


def _draw(key: str) -> Column:
    """The surrogate of an entity `kind, canonical, role` at its `attempt`."""
    canonical, digest = F.col("canonical"), F.sha2(F.concat_ws("|", F.lit(key), "kind", "canonical", F.col("attempt").cast("string")), 256)
    domain = F.substring_index(canonical, "@", -1)
    host = F.substring(F.translate(F.sha2(F.concat_ws("|", F.lit(key), domain), 256), "0123456789", "ghijklmnop"), 1, 12)
    ending = F.when(F.substring_index(domain, ".", -1).isin("com", "net", "org"), F.substring_index(domain, ".", -1)).otherwise("com")
    prefix = lambda n: F.concat(F.substring(canonical, 1, n), F.substr(_same_shape(canonical, digest), F.lit(n + 1)))
    cyrillic = canonical.rlike(r"\p{IsCyrillic}")
    return (F.when(F.col("kind") == "email", F.concat(_same_shape(F.substring_index(canonical, "@", 1), digest), F.lit("@"), host, F.lit(".example."), ending))
            .when(F.col("kind") == "secret", F.substr(F.concat(digest, F.reverse(digest)), F.lit(1), F.length(canonical)))
            .when(F.col("kind") == "ip", F.concat_ws(".", *[(_number(digest, i) % 254 + 1).cast("string") for i in range(4)]))
            .when(F.col("kind") == "ipv6", F.concat_ws(":", F.lit("2001:db8"), *[F.substring(digest, i, 4) for i in range(1, 25, 4)]))
            .when(F.col("kind") == "iban", F.upper(prefix(2)))
            .when(F.col("kind") == "token", prefix(4))
            .when(F.col("kind") == "name", F.when(cyrillic, _name(digest, "cyrillic")).otherwise(_name(digest, "latin")))
            .otherwise(prefix(1)))


def _distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Adds `surrogate` to the distinct `kind, canonical, role`.

    Where several entities draw the same one, all but the first draw again, and so does an
    entity that drew a real one, until every surrogate is free."""
    entities = stored(entities.withColumn("attempt", F.lit(0)), "entities")
    real = entities.select("kind", F.col("canonical").alias("taken")).distinct()
    while True:
        drawn = stored(entities.withColumn("surrogate", _draw(key)).withColumn("taken", F.lower("surrogate")), "surrogates")
        owners = drawn.groupBy("kind", "taken").agg(F.min(F.struct("canonical", "role")).alias("owner"))
        checked = (drawn.join(owners, ["kind", "taken"]).join(real.withColumn("is_real", F.lit(True)), ["kind", "taken"], "left")
                   .withColumn("clash", (F.struct("canonical", "role") != F.col("owner")) | F.col("is_real").isNotNull()))
        checked = stored(checked, "checked-surrogates")
        if checked.where("clash").isEmpty():
            return checked.select("kind", "canonical", "role", "surrogate")
        entities = checked.select("kind", "canonical", "role", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))


def _dressed(mention: Column, surrogate: Column) -> Column:
    """A surrogate in the format of the mention it replaces."""
    ordinal = lambda i: F.length(F.regexp_replace(F.substr(mention, F.lit(1), i + 1), "[^0-9A-Za-z]", ""))
    spaced = F.array_join(F.transform(F.split(mention, ""), lambda c, i: F.when(
        c.rlike("^[0-9A-Za-z]$"), F.substr(surrogate, ordinal(i), F.lit(1))).otherwise(c)), "")
    return (F.when(F.col("kind").isin(*_NUMBERS, "iban"), spaced)
            .when(F.col("kind").isin("secret", "token") & (F.upper(mention) == mention), F.upper(surrogate))
            .otherwise(surrogate))


def _forms(mention: Column, parts: Column) -> Column:
    """`form, surrogate, rank, loose` of a mention and, for a name, of what else may stand for
    it in the same text.  Forms of full names have the lower rank; loose ones have no title."""
    title, name = F.regexp_extract(mention, f"^{_TITLE}", 0), F.regexp_replace(mention, f"^{_TITLE}", "")
    words = F.split(name, " ")
    form = lambda text, surrogate, rank, loose: F.struct(
        text.alias("form"), surrogate.alias("surrogate"), F.lit(rank).alias("rank"), F.lit(loose).alias("loose"))
    full = [form(mention, F.concat(title, F.array_join(parts, " ")), 0, False), form(name, F.array_join(parts, " "), 0, True),
            form(F.concat(title, F.get(words, F.lit(0))), F.concat(title, F.get(parts, F.lit(0))), 0, False),
            *[form(F.get(words, F.lit(i)), F.get(parts, F.lit(i)), 0, True) for i in (0, 1)]]
    short = [form(mention, F.concat(title, parts[0]), 1, False), form(name, parts[0], 1, True)]
    forms = F.when(F.col("kind") != "name", F.array(form(mention, _dressed(mention, parts[0]), 0, False))).when(
        F.size(parts) > 1, F.array(*full)).otherwise(F.array(*short))
    return F.filter(forms, lambda x: ~(x["loose"] & F.lower(x["form"]).isin(_PARTICLES)))


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with surrogates in the text, and `n_entities`, how many mentions were replaced.

    The same mention of the same entity is replaced alike everywhere, also in other layouts
    of a number and other cases of an address.  A name is found by its title, and then
    without title or shortened in the whole text.  A null text stays null and has no
    entities; repeated rows are replaced alike; a column named `n_entities` is replaced.
    """
    text, mention = F.col(text_col), F.col("mention")
    mentions = docs.select(F.col(id_col).alias("__doc"), F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(ANY_ENTITY), F.lit(0)))).alias("mention"))
    mentions = stored(mentions, "mentions")
    kind = reduce(lambda found, k: found.when(mention.rlike(f"^(?:{PATTERNS[k]})$"), k), list(PATTERNS)[1:],
                  F.when(mention.rlike(f"^(?:{PATTERNS['email']})$"), "email"))
    words = (F.when(F.col("kind").isin(*_NUMBERS), F.array(F.regexp_replace(mention, r"\D", "")))
             .when(F.col("kind") == "iban", F.array(F.lower(F.replace(mention, F.lit(" ")))))
             .when(F.col("kind") == "name", F.split(F.lower(F.regexp_replace(mention, f"^{_TITLE}", "")), " ")).otherwise(F.array(F.lower(mention))))
    gender = F.when(mention.rlike(f"^{FEMALE_TITLES}"), "female").when(mention.rlike(f"^{MALE_TITLES}"), "male").otherwise("given")
    known = (mentions.select("mention").distinct().withColumn("kind", kind).withColumn("words", words)
             .select("mention", "kind", F.size("words").alias("n_words"), F.posexplode("words").alias("at", "canonical"))
             .withColumn("role", F.when(F.col("kind") != "name", "").when((F.col("n_words") > 1) & (F.col("at") == 0), gender).otherwise("family")))
    known = stored(known, "known-mentions")
    surrogates = _distinct_surrogates(known.select("kind", "canonical", "role").distinct(), key)
    parts = F.transform(F.array_sort(F.collect_list(F.struct("at", "surrogate"))), lambda x: x["surrogate"])
    replaced = stored(known.join(surrogates, ["kind", "canonical", "role"]).groupBy("mention", "kind").agg(parts.alias("parts"))
                      .select("mention", _forms(mention, F.col("parts")).alias("forms")), "replacements")
    by_doc = (mentions.join(replaced, "mention").select("__doc", F.inline("forms")).groupBy("__doc", "form")
              .agg(F.min(F.struct("rank", "surrogate", "loose")).alias("best")).groupBy("__doc")
              .agg(F.map_from_entries(F.collect_list(F.struct("form", "best.surrogate"))).alias("__surrogates"),
                   F.sort_array(F.collect_list(F.when(F.col("best.loose"), F.col("form"))), asc=False).alias("__names")))
    docs = docs.drop("n_entities").join(by_doc, F.col(id_col).eqNullSafe(F.col("__doc")), "left")
    # In falling order a full name comes before its first word.
    pattern = F.when(F.size("__names") > 0, F.concat(F.lit(ANY_ENTITY + r"|(?<!\p{L})(?:"), F.array_join("__names", "|"), F.lit(r")(?!\p{L})"))).otherwise(ANY_ENTITY)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    rebuilt = F.array_join(F.zip_with(F.split(text, pattern, -1), found, lambda between, entity: F.concat(
        between, F.coalesce(F.element_at("__surrogates", entity), F.lit("")))), "")
    return (docs.withColumn("n_entities", F.when(F.col("__surrogates").isNull(), 0).otherwise(F.coalesce(F.size(found), F.lit(0))).cast("long"))
            .withColumn(text_col, F.when(F.col("__surrogates").isNull(), text).otherwise(rebuilt)).drop("__doc", "__surrogates", "__names"))


def replace_in_documents(spark: SparkSession, folder: str, key: str = "set-your-own-key") -> DataFrame:
    """Every stored document with surrogates for its personal data."""
    return replace_personal_data(read_table(spark, folder, "documents"), key).select("doc_id", "text", "n_entities")
