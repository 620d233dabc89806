"""License scans by diagonal voting, with built-in functions only.

Every k-gram of a text is joined to the places that it has in the templates. A copy of a template
puts its k-grams on one diagonal, which is the place in the text less the place in the template,
and an inserted or missing word moves the rest to a neighbouring one. Bands of diagonals with
enough votes are verified by their edit distance in words. Only matches are shuffled, never texts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    decode,
    explode,
    get,
    greatest,
    lag,
    length,
    levenshtein,
    lit,
    lpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from loadcube.llm.documents import (
    KEY,
    PLAIN_WORD,
    count_plain_words,
    keyed_texts,
    plain_words,
    explode_ngrams,
)
from loadcube.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES, Template
from loadcube.operators.frames import constant_frame

# The templates are broadcast, and each of their words is coded as one UTF-16 character.
MAX_TEMPLATE_WORDS = 50_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = (*LICENSE_NAMES, *LICENSE_NOTICES),
    gram_words: int = 3,
) -> DataFrame:
    """Each row's `doc_id`, `n_words` and `spans`: where templates stand, in order of their start.

    A span has `start` and `end` in words from 0, the `template`'s number and `label`, and a `score`
    of 1 less the share of the template's words that had to be edited. ASCII case and punctuation
    are ignored, and matches may overlap. A null or empty text has no spans, and repeated rows
    get the same ones.
    """
    described = [
        _template_metadata(number, each, gram_words)
        for number, each in enumerate(templates)
    ]
    if sum(each["length"] for each in described) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates may have at most {MAX_TEMPLATE_WORDS} words in all"
        )
    schema = (
        "template int, label string, words array<string>, length int, k int, edits int"
    )
    wordings = constant_frame(docs.sparkSession, described, schema)

    texts = keyed_texts(docs)
    votes = _count_diagonal_votes(texts, wordings, {each["k"] for each in described})
    spans = _verify_bands(_merge_diagonals(votes), wordings)
    span = struct("start", "end", "template", "label", "score")
    found = spans.groupBy(*KEY).agg(sort_array(collect_list(span)).alias("spans"))
    counted = texts.select(
        *KEY, "doc_id", count_plain_words(col("text")).alias("n_words")
    )
    joined = counted.join(found, KEY, "left")
    return joined.select("doc_id", "n_words", coalesce("spans", array()).alias("spans"))


def _template_metadata(
    number: int, template: Template, gram_words: int
) -> dict[str, object]:
    words = re.findall(PLAIN_WORD, template.text.encode().lower().decode())
    if not words:
        raise ValueError(f"the template for {template.label} has no words")
    edits = int(len(words) * (1 - template.min_score) + 1e-9)
    # An edit spoils at most k grams, so with this k one is left wherever the edits fall.
    k = max(1, min(gram_words, len(words) // (edits + 1)))
    shape = {"words": words, "length": len(words), "k": k, "edits": edits}
    return {"template": number, "label": template.label, **shape}


def _count_diagonal_votes(
    texts: DataFrame, wordings: DataFrame, sizes: set[int]
) -> DataFrame:
    """The votes of each diagonal, with the words of the text around it."""
    before = get("words", col("position") - 1)
    own_grams = explode_ngrams(wordings, sizes).filter("gram_size = k")
    places = own_grams.withColumns(
        {"offset": col("position"), "before": before}
    ).select("gram", "template", "length", "k", "edits", "offset", "before")
    grams = explode_ngrams(
        texts.select(*KEY, plain_words(col("text")).alias("words")), sizes
    )
    matches = grams.join(broadcast(places), "gram")

    diagonal = col("position") - col("offset")
    origin = greatest(diagonal - col("edits"), lit(0))
    nearby = F.slice("words", origin + 1, col("length") + 2 * col("edits"))
    continues_run = coalesce(before == col("before"), lit(False))
    context = when(
        ~continues_run, struct(origin.alias("origin"), nearby.alias("words"))
    )
    shape = [*KEY, "template", "length", "k", "edits"]
    ballots = matches.select(
        *shape, diagonal.alias("diagonal"), context.alias("context")
    )
    return ballots.groupBy(*shape, "diagonal").agg(
        count("*").alias("votes"), F.first("context", ignorenulls=True).alias("context")
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Bands of diagonals that the allowed edits could connect, if they have enough votes."""
    along = Window.partitionBy(*KEY, "template").orderBy("diagonal")
    apart = col("diagonal") - lag("diagonal").over(along) > col("edits")
    banded = votes.withColumn("band", count_if(apart).over(along))
    strongest = F.max(struct("votes", "diagonal", "context"))
    bands = banded.groupBy(*KEY, "template", "length", "k", "edits", "band").agg(
        F.sum("votes").alias("votes"),
        strongest["diagonal"].alias("diagonal"),
        strongest["context"].alias("context"),
    )
    return bands.filter("votes >= length - k + 1 - k * edits")


def _verify_bands(bands: DataFrame, wordings: DataFrame) -> DataFrame:
    """The span around each band that is closest to its template, if it is close enough."""

    def spell(words: Column | str) -> Column:
        numbers = transform(words, lambda word: array_position("words", word) + 1)
        units = transform(numbers, lambda number: lpad(F.hex(number), 4, "0"))
        return decode(unhex(array_join(units, "")), "UTF-16BE")

    def around(place: Column) -> Column:
        return explode(sequence(place - col("edits"), place + col("edits")))

    labelled = bands.join(
        broadcast(wordings.select("template", "label", "words")), "template"
    )
    spelled = labelled.withColumns(
        {"wanted": spell("words"), "found": spell("context.words")}
    )
    tried = spelled.withColumn("start", around(col("diagonal")))
    tried = tried.withColumn("end", around(col("diagonal") + col("length")))
    first, stop = (col(bound) - col("context.origin") for bound in ("start", "end"))
    inside = tried.filter((first >= 0) & (first < stop) & (stop <= length("found")))
    distance = levenshtein(substring("found", first + 1, stop - first), "wanted")
    closest = F.min(struct(distance.alias("distance"), "start", "end")).alias("closest")
    best = inside.groupBy(*KEY, "template", "band", "label", "length", "edits").agg(
        closest
    )
    score = (1 - col("closest.distance") / col("length")).alias("score")
    close = best.filter("closest.distance <= edits")
    return close.select(
        *KEY, "closest.start", "closest.end", "template", "label", score
    )
