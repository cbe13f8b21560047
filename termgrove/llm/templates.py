"""Convert texts to templates: lowercase words with typed placeholders for numbers, names and units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
NAMED, FOLDED, BY_SENTENCE = READINGS = range(3)

# Spelled-out English numbers.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
billion dozen
""".split()

# Units of currency, length, weight, volume, time, etc. The nouns also match with a plural "s".
UNIT_SYMBOLS = "$ € £ ¥ % usd eur mm cm m km ft mg g kg lb lbs oz ml l sec min h hr hrs mph kph".split()
UNIT_NOUNS = """
dollar euro cent millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches
foot feet yard mile acre gram kilogram pound ounce ton liter litre gallon cup second minute hour day week
month year degree percent
""".split()

# Common sentence-initial words, whose capitalisation does not indicate a name.
SENTENCE_STARTERS = """
A After All An And Are As At Before But By Calculate Can Did Do Does Each Every Find For From Given He Her
His How I If In Is It Its Let Of On Once She So Solve Suppose That The Their Then There These They This To
We What When Where Which While Who Why With You
""".split()

_UNITS = [*UNIT_SYMBOLS, *UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS)]
_NON_NAME_PATTERN = "|".join(
    [*SENTENCE_STARTERS, *(word.capitalize() for word in NUMBER_WORDS)]
)
_NAME_WORD = rf"(?=\p{{Lu}}\p{{Ll}})(?!(?:{_NON_NAME_PATTERN})(?![\p{{L}}\p{{M}}]))[\p{{L}}\p{{M}}]+"
_TOKEN = "|".join(
    [
        r"\p{Ll}[\p{L}\p{M}]*+",
        rf"{_NAME_WORD}(?:\s+{_NAME_WORD}){{0,2}}",
        r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]",
        r"[\p{L}\p{M}]++",
        r"[0-9]++(?:[.,][0-9]++){0,6}",
        "[$€£¥%]",
    ]
)
_SENTENCE_END = r'[!?:;\n"“”„«»。！？]|\.(?![0-9])'
# Split points that never fall inside a word, name or number. The first pattern also separates sentences.
_SENTENCE_BOUNDARY = r'(?<=[!?;"“”„«»。！？])|(?<=[.:])(?=\s)|(?<=\n)(?![\s\p{Lu}])'
_WORD_BOUNDARY = r"(?<=\s)(?!\s|\p{Lu}\p{Ll})"


def build_templates(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with two equal-length arrays: lowercase ``words`` and their ``template``.

    Punctuation and whitespace are dropped. A name is a sequence of up to three capitalised words and counts as
    one word. Each Chinese or Japanese character is a separate word. Null text produces null arrays.
    """
    other_columns = [name for name in df.columns if name != "text"]
    tokens_df = df.select(
        *other_columns, F.regexp_extract_all("text", F.lit(_TOKEN), 0).alias("tokens")
    )
    words_df = tokens_df.withColumn(
        "words", F.transform("tokens", lambda token: F.lower(token))
    )
    return words_df.select(
        *other_columns,
        "words",
        F.zip_with("tokens", "words", _placeholder).alias("template"),
    )


def explode_template_variants(df: DataFrame, by_sentence: bool = True) -> DataFrame:
    """Like ``build_templates``, but return one row per text and variant, identified by the ``reading`` column.

    ``NAMED`` is the standard template. ``FOLDED`` does not mask names, so it is case-insensitive.
    ``BY_SENTENCE`` treats each sentence, quotation or line as one word and uses no placeholders.
    """
    other_columns = [name for name in df.columns if name != "text"]
    split_words = F.zip_with(
        "words",
        "template",
        lambda word, mask: F.when(mask == NAME, F.split(word, r"\s+")).otherwise(
            F.array(word)
        ),
    )
    parts = F.split(F.lower("text"), _SENTENCE_END)
    sentences = F.transform(
        parts,
        lambda part: F.array_join(F.regexp_extract_all(part, F.lit(_TOKEN), 0), " "),
    )
    templates_df = build_templates(
        df.withColumn("sentences", F.array_remove(sentences, ""))
    )
    templates_df = templates_df.withColumn("singles", F.flatten(split_words))
    case_folded = F.transform("singles", lambda word: _mask_by_type(word, F.lit(False)))
    variants = [(NAMED, "words", F.col("template")), (FOLDED, "singles", case_folded)]
    variants += [(BY_SENTENCE, "sentences", F.col("sentences"))] * by_sentence
    variant_structs = (
        F.struct(
            F.lit(variant).alias("reading"),
            F.col(words_column).alias("words"),
            template.alias("template"),
        )
        for variant, words_column, template in variants
    )
    return templates_df.select(
        *other_columns, F.inline_outer(F.array(*variant_structs))
    )


def split_into_chunks(
    df: DataFrame, chunk_size: int, by_sentence: bool = True
) -> DataFrame:
    """Split each ``text`` into one row per chunk, indexed by ``piece``.

    A chunk ends at the first word boundary after ``chunk_size`` characters, or the first sentence boundary if
    ``by_sentence`` is set. Concatenating the chunks' template variants gives those of the full text.
    """
    boundary = (
        _SENTENCE_BOUNDARY if by_sentence else f"{_SENTENCE_BOUNDARY}|{_WORD_BOUNDARY}"
    )
    chunks = F.regexp_extract_all(
        "text", F.lit(rf"(?s).{{1,{chunk_size}}}+.*?(?:{boundary}|\z)"), 0
    )
    other_columns = [name for name in df.columns if name != "text"]
    return df.select(*other_columns, F.posexplode(chunks).alias("piece", "text"))


def _placeholder(token: Column, word: Column) -> Column:
    return _mask_by_type(
        word,
        (token != word)
        & token.rlike(r"^\p{Lu}\p{Ll}")
        & ~token.isin(SENTENCE_STARTERS),
    )


def _mask_by_type(word: Column, is_name: Column) -> Column:
    # Digits sort between "/" and ":" in ASCII.
    is_numeric = (word < ":") & (word > "/")
    mask = F.when(word.isin(NUMBER_WORDS), NUMBER).when(is_name, NAME).otherwise(UNIT)
    return (
        F.when(is_numeric, NUMBER)
        .when(word.isin(NUMBER_WORDS + _UNITS), mask)
        .when(is_name, NAME)
        .otherwise(word)
    )
