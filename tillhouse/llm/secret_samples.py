"""Generate synthetic training samples for the secret model from an unlabelled corpus.

Negative samples are identifiers that combine corpus words and programming terms in common naming conventions.
Positive samples are hash digests encoded in the alphabets typically used for keys. No real secrets are needed.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    initcap,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    stack,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from tillhouse.llm.documents import evaluate_once, sanitize_text

# Words that are common in the names of variables, settings and paths.
IDENTIFIER_WORDS = """
    access account adapter add address application array async attribute auth backup base block body buffer build
    byte cache callback change check class client close column command config connection content context controller
    copy count create current custom data debug default delete device directory display document download element
    empty enable encoding error event exception execute export factory field file filter find first flag format frame
    function get global group handler hash header helper host http id image import index info input instance item
    job json key label layout length level library limit link list load local lock log manager map max message method
    min model module name network new next node null number object offset option order output package page parse path
    policy pool process project property provider proxy public query queue read request resource response result
    retry row save schema search security server service session set size source sql start status storage stream
    string subject sync system table task template test text thread timeout type update url user utils valid value
    version view window with worker write xml zone
""".split()


def generate_training_samples(
    docs: DataFrame, max_docs: int = 2000, samples_per_label: int = 20_000
) -> DataFrame:
    """Generate about ``samples_per_label`` rows of ``sample`` for each value of ``is_random``.

    Samples are derived from at most ``max_docs`` documents, selected by hash so that the output is deterministic.
    """
    n_docs = max(docs.count(), 1)
    doc_hash = xxhash64("doc_id", "text").alias("draw")
    sampled = docs.select(doc_hash, "text").filter(
        col("draw") / 2.0**64 + 0.5 <= 2 * max_docs / n_docs
    )
    words = regexp_extract_all(
        lower(sanitize_text()), lit(r"\b[a-z]{2,30}\b"), 0
    ).alias("words")
    selected = (
        sampled.orderBy("draw")
        .limit(max_docs)
        .repartition("draw")
        .select("draw", words)
    )
    sample_indices = sequence(
        lit(1), lit(math.ceil(samples_per_label / min(n_docs, max_docs)))
    )
    seeded = selected.withColumn("number", explode(sample_indices)).withColumn(
        "seed", xxhash64("draw", "number")
    )
    labelled = stack(
        lit(2), _synthetic_identifier(), lit(False), _random_string(), lit(True)
    )
    return seeded.select(labelled.alias("sample", "is_random"))


def _synthetic_identifier() -> Column:
    identifier_words = split(lit(" ".join(IDENTIFIER_WORDS)), " ")

    def sample_word(position: int) -> Column:
        from_corpus = (size("words") > 0) & (
            _seeded_index(f"vocabulary {position}", 2) == 0
        )
        return _seeded_choice(
            f"word {position}",
            when(from_corpus, col("words")).otherwise(identifier_words),
        )

    def apply_naming_style(parts: Column) -> Column:
        capitalised = transform(parts, lambda part: initcap(part))
        styles = [
            *[concat_ws(separator, parts) for separator in ("", "_", "-", "/")],
            concat(lit("__"), concat_ws("_", parts), lit("__")),
            concat(lit("--"), concat_ws("-", parts)),
            concat_ws("", capitalised),
            concat_ws("", parts[0], F.slice(capitalised, 2, 4)),
            concat_ws("", upper(parts[0]), F.slice(capitalised, 2, 4)),
            concat_ws("_", capitalised),
            upper(concat_ws("_", parts)),
            concat_ws(
                "-", _seeded_index("number", 10**9), _seeded_index("suffix", 10**4)
            ),
        ]
        return _seeded_choice("style", array(*styles))

    numeric_suffix = when(
        _seeded_index("numbered", 6) == 0, _seeded_index("number", 2100).cast("string")
    )
    return evaluate_once(
        array_compact(
            array(sample_word(0), sample_word(1), sample_word(2), numeric_suffix)
        ),
        apply_naming_style,
    )


def _random_string() -> Column:
    digest = sha2(col("seed").cast("string"), 256)
    base64 = F.base64(unhex(digest))
    base36 = _digest_to_base(digest, 36)
    # Base 26 uses 0-9 and A-P, so map the digits to Q-Z to get letters only.
    letters = translate(
        _digest_to_base(digest, 26), string.digits, string.ascii_uppercase[-10:]
    )
    encodings = [
        digest,
        upper(digest),
        base36,
        lower(base36),
        letters,
        lower(letters),
        base64,
        translate(base64, "+/=", "-_"),
        translate(base64, "+/=", ""),
    ]
    return _seeded_choice("alphabet", array(*encodings))


def _digest_to_base(digest: Column, base: int) -> Column:
    return concat(
        *[
            substring(conv(substring(digest, pos, 16), 16, base), -10, 10)
            for pos in (1, 17, 33, 49)
        ]
    )


def _seeded_index(salt: str, upper_bound: Column | int) -> Column:
    return pmod(xxhash64("seed", lit(salt)), lit(upper_bound))


def _seeded_choice(salt: str, options: Column) -> Column:
    return options[_seeded_index(salt, size(options))]
