"""Replace personal data by keyed surrogates of the same type and format.

Built from DataFrame functions only. Every distinct entity is drawn one
surrogate from a keyed hash: digits stay digits, letters keep their case and
script, addresses stay valid, card numbers keep their checksum, and names keep
the gender that their title tells. Names are found after a title, and then
wherever the same text mentions them as a whole word. The same entity gets the same surrogate in
every document; two entities never share one, and no surrogate is itself an
entity of the text. Clashes are drawn again until none is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrate.llm.staging import staged

# A capitalised word, also with a part before it as in O'Brien or Anna-Maria.
NAME = r"(?:\p{Lu}\p{L}{0,30}[-'’])?\p{Lu}\p{L}{1,30}"
MALE_TITLES = "Mr|Herr|Monsieur|Señor|Sr|Господин|Κύριος"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|Κυρία"
OTHER_TITLES = "Dr|Prof|Professor|Доктор"
PARTICLES = "(?:(?:de|del|della|der|den|di|da|du|la|le|van|von|zu|ter|bin|al) )?" * 2

# One alternative per kind of entity. The three named parts of a name come
# first, since a group tells them apart from the others.
NAMES = "|".join(
    [
        rf"(?=\p{{Lu}})(?<=\b(?:{MALE_TITLES})\.? )({NAME})(?= {PARTICLES}{NAME})",  # group 1: a man's given name
        rf"(?=\p{{Lu}})(?<=\b(?:{FEMALE_TITLES})\.? )({NAME})(?= {PARTICLES}{NAME})",  # group 2: a woman's given name
        # Group 3: a family name, or any name after a title that both have.
        rf"(?=\p{{Lu}})(?<=\b(?:{MALE_TITLES}|{FEMALE_TITLES}|{OTHER_TITLES})\.? (?:(?:{NAME}|\p{{Lu}}\.) )?{PARTICLES})({NAME})",
    ]
)
PATTERN = "|".join(
    [
        NAMES,
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+\.[\p{L}\p{N}.-]*[\p{L}\p{N}]",  # e-mail address
        r"(?<![\p{L}\p{N}])[0-9a-fA-F]{32,}(?![\p{L}\p{N}])",  # secret in hexadecimal
        r"(?<![\p{L}\p{N}])(?:AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36})(?![\p{L}\p{N}])",  # access key
        r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?![\p{L}\p{N}])",  # bank account (IBAN)
        r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",  # IPv4 address
        r"(?<![\p{L}\p{N}:])(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}|(?:[0-9a-fA-F]{1,4}:){1,6}(?::[0-9a-fA-F]{1,4}){1,6})(?![\p{L}\p{N}:])",  # IPv6 address
        r"(?<![\d.,])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?![.,]?\d)",  # payment card
        r"(?<![\p{L}\p{N}])\+\d{1,3}(?:[ .-]?\(?\d{2,5}\)?){2,5}(?!\d)",  # international telephone number
        r"(?<![\p{L}\p{N}+-])(?:\(\d{3}\) ?|\d{3}[-.])\d{3}[-.]\d{4}(?![\d-])",  # national telephone number
        r"(?<![\p{L}\p{N}.,+/-])0\d{1,4}[ /-]\d{3,4}[ -]?\d{3,5}(?![\p{L}\d.,/-])",  # telephone number with an area code
        r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\d-])",  # social security number
    ]
)
# Where a text has a name after a title, each of its other capitalised words (group 4) may mention that name again.
MENTIONS = PATTERN + rf"|(?<![\p{{L}}\p{{N}}])({NAME})(?![\p{{L}}\p{{N}}])"
SYLLABLES = {"latin": "ba be bi do du fa go ka ke li lo ma me mi na ne no pa ra re ri ro sa se ta te ti to va vi".split(),
             "cyrillic": "ба бе во га го да до за ка ко ла ле ли ло ма ми на не но па ра ре ро са та те ти то ва ви".split(),
             "greek": "βα βε γα δα δε ζα κα κο λα λε λι λο μα με μι μο να νε νι νο πα πε ρα ρε ρο σα σε τα τε τι το φα".split()}
ENDINGS = {"latin": {"male": "n", "female": "na", "family": "sen"}, "cyrillic": {"male": "н", "female": "на", "family": "ко"}, "greek": {"male": "νος", "female": "να", "family": "κης"}}
MAX_DRAWS = 40


def _draw(stream: Column, i: Column, size: int) -> Column:
    """The i-th number (from 0) below ``size`` of a stream of hexadecimal digits; the stream repeats after 64."""
    return F.conv(F.substring(stream, F.pmod(i, F.lit(64)) * 4 + 1, F.lit(4)), 16, 10).cast("int") % size


def _luhn(digits: Column) -> Column:
    """Checksum of a card number, 0 if it is valid."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(places, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10


def _other_characters(text: Column, stream: Column) -> Column:
    """Each letter and digit replaced by another of its kind; hexadecimal text stays hexadecimal."""
    hexadecimal = text.rlike("^[0-9a-fA-F]{32,}$")

    def other(c: Column, i: Column) -> Column:
        def pick(letters: str) -> Column:
            return F.substring(F.lit(letters), _draw(stream, i, len(letters)) + 1, F.lit(1))

        latin = F.when(hexadecimal, pick("abcdef")).otherwise(pick("abcdefghijklmnopqrstuvwxyz"))
        letter = F.when(c.rlike(r"\p{IsCyrillic}"), pick("абвгдежзиклмнопрстуфхцчшщэюя")).when(c.rlike(r"\p{IsGreek}"), pick("αβγδεζηθικλμνξοπρστυφχψω")).otherwise(latin)
        return F.when(c.rlike("[0-9]"), pick("0123456789")).when(c.rlike(r"\p{Lu}"), F.upper(letter)).when(c.rlike(r"\p{L}"), letter).otherwise(c)

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _name(entity: Column, kind: Column, stream: Column, draws: Column) -> Column:
    """A made-up name of two syllables, one more for every draw, in the entity's script and with the kind's ending."""

    def name(script: str) -> Column:
        parts = F.array(*[F.lit(s) for s in SYLLABLES[script]])
        start = F.array_join(F.transform(F.sequence(F.lit(0), draws + 1), lambda i: F.get(parts, _draw(stream, i, len(SYLLABLES[script])))), "")
        ending = F.create_map(*[F.lit(x) for pair in ENDINGS[script].items() for x in pair])
        return F.initcap(F.concat(start, F.element_at(ending, kind)))

    return F.when(entity.rlike(r"\p{IsCyrillic}"), name("cyrillic")).when(entity.rlike(r"\p{IsGreek}"), name("greek")).otherwise(name("latin"))


def with_surrogate(entities: DataFrame, key: str) -> DataFrame:
    """Add each entity's ``surrogate`` at its ``draws``-th draw; ``kind`` is male, female or family for names, else other."""
    seed = F.concat_ws("\u0001", F.lit(key), "kind", "entity", F.col("draws").cast("string"))
    rows = entities.withColumn("_stream", F.concat(F.sha2(seed, 512), F.sha2(F.concat(seed, F.lit("+")), 512)))
    rows = rows.withColumn("_other", _other_characters(F.col("entity"), F.col("_stream")))
    entity, stream, other = F.col("entity"), F.col("_stream"), F.col("_other")
    octets = [(_draw(stream, F.lit(i), 254) + 1).cast("string") for i in range(4)]
    top = F.regexp_extract(entity, r"\.[^.]+$", 0)  # the last label of a domain stays
    digits, made = F.regexp_replace(entity, "[ -]", ""), F.regexp_replace(other, "[ -]", "")
    last = F.pmod(_luhn(digits) - _luhn(F.concat(F.substring(made, F.lit(1), F.length(made) - 1), F.lit("0"))), F.lit(10))
    card = F.concat(F.substring(other, F.lit(1), F.length(other) - 1), last.cast("string"))
    code = F.regexp_extract(entity, r"^\+\d{1,3}(?=\D)", 0)  # the country code stays
    drawn = (
        F.when(F.col("kind") != "other", _name(entity, F.col("kind"), stream, F.col("draws")))
        .when(entity.contains("@"), F.concat(F.substring(other, F.lit(1), F.length(other) - F.length(top)), top))
        .when(entity.rlike(r"^\d+(\.\d+){3}$"), F.concat_ws(".", *octets))
        .when(entity.rlike(r"^(\d{13,19}|\d{4}([ -]\d{4}){3})$"), card)
        .when(entity.startswith("+"), F.concat(code, F.substring(other, F.length(code) + 1, F.length(other))))
        .otherwise(other)
    )
    return rows.withColumn("surrogate", drawn).drop("_stream", "_other")


def draw_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct ``(kind, entity)``; fails if the entities of a format leave no room for others."""
    entities = staged(entities.distinct(), "entities")
    settled, open_rows = None, entities.withColumn("draws", F.lit(0))
    for _ in range(MAX_DRAWS):
        drawn = with_surrogate(open_rows, key).withColumn("old", F.lit(False))
        every = drawn if settled is None else drawn.unionByName(settled.withColumn("old", F.lit(True)))
        first = every.groupBy("surrogate").agg(F.min(F.struct(~F.col("old"), "kind", "entity")).alias("first"))
        taken = entities.select(F.when(F.col("kind") == "other", F.col("entity")).otherwise(F.initcap("entity")).alias("surrogate")).distinct().withColumn("taken", F.lit(True))
        judged = every.join(first, "surrogate").join(taken, "surrogate", "left")
        good = (F.col("first.kind") == F.col("kind")) & (F.col("first.entity") == F.col("entity")) & F.col("taken").isNull()
        judged = staged(judged.select("kind", "entity", "draws", "surrogate", good.alias("good")), "surrogates")
        settled = judged.where("good").drop("good")
        open_rows = judged.where("not good").select("kind", "entity", (F.col("draws") + 1).alias("draws"))
        if open_rows.isEmpty():
            return settled.select("kind", "entity", "surrogate")
    raise ValueError(f"some entities share their surrogate after {MAX_DRAWS} draws")


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every detected entity in ``text`` replaced, and ``n_chars``, if there, counted anew.

    Null and empty texts, and texts without entities, stay as they are. All
    rows and other columns stay, repeated rows and null ids too.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = staged(docs.select(row, F.coalesce(F.col("text").rlike(PATTERN), F.lit(False)).alias("suspect")), "searched_texts")
    text = F.col("row.text")
    named = text.rlike(NAMES)

    def group(g: int) -> Column:
        usual = F.regexp_extract_all(text, F.lit(PATTERN), F.lit(g)) if g < 4 else F.array().cast("array<string>")
        return F.when(named, F.regexp_extract_all(text, F.lit(MENTIONS), F.lit(g))).otherwise(usual)

    groups = [group(g).alias(k) for g, k in enumerate(("entity", "male", "female", "family", "word"))]
    between = F.when(named, F.split(text, MENTIONS, -1)).otherwise(F.split(text, PATTERN, -1)).alias("between")
    found = staged(rows.where("suspect").select("row", between, F.monotonically_increasing_id().alias("at"), *groups), "entities_in_text")
    each = found.where(F.size("entity") > 0).select("at", F.posexplode(F.arrays_zip("entity", "male", "female", "family", "word")).alias("place", "hit"))
    kind = F.when(F.col("hit.male") != "", "male").when(F.col("hit.female") != "", "female").when(F.col("hit.family") != "", "family").when(F.col("hit.word") != "", "word").otherwise("other")
    each = each.select("at", "place", kind.alias("kind"), F.col("hit.entity").alias("written"))
    # A name is the same in capitals.
    each = each.withColumn("entity", F.when(F.col("kind") == "other", F.col("written")).otherwise(F.lower("written")))
    entities, others = each.where("kind <> 'word'"), each.where("kind = 'word'")
    names = entities.where("kind <> 'other'").groupBy("at", "entity").agg(F.min("kind").alias("known"))  # a family name before a given one
    others = others.join(names, ["at", "entity"], "left")
    entities = entities.unionByName(others.where("known is not null").select("at", "place", F.col("known").alias("kind"), "written", "entity"))
    capitals = (F.col("kind") != "other") & (F.col("written") == F.upper("written"))
    replaced = entities.join(draw_surrogates(entities.select("kind", "entity"), key), ["kind", "entity"])
    replaced = replaced.select("at", "place", F.when(capitals, F.upper("surrogate")).otherwise(F.col("surrogate")).alias("surrogate"))
    replaced = replaced.unionByName(others.where("known is null").select("at", "place", F.col("written").alias("surrogate")))
    replaced = replaced.groupBy("at").agg(F.sort_array(F.collect_list(F.struct("place", "surrogate"))).alias("new"))
    joined = F.zip_with("between", F.coalesce("new.surrogate", F.array().cast("array<string>")), lambda text, new: F.concat(text, F.coalesce(new, F.lit(""))))
    changed = found.join(replaced, "at", "left").select(F.col("row").withField("text", F.array_join(joined, "")).alias("row")).select("row.*")
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return rows.where("not suspect").select("row.*").unionByName(changed.select(*docs.columns))


def pseudonymise_table(spark: SparkSession, input_dir: str, key: str = "skyrate") -> DataFrame:
    """Every document with its personal data replaced. Keep ``key`` secret where surrogates must not be guessed."""
    return pseudonymise(spark.read.parquet(f"{input_dir}/documents.parquet"), key)
