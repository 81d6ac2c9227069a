"""Temperature-based source mixing, weighting each source by its token share raised to an exponent.

An exponent of 1 keeps the natural distribution, and 0 makes it uniform. Weights are applied without
random sampling: a source's documents are hashed into blocks, the blocks are reordered each epoch,
and documents are taken until the source's token budget is reached. Tasks operate on blocks rather
than whole sources, however large, and sources are never collected to the driver, however many.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.errors import SettingsError
from linkloom.functions.draws import DEFAULT_SEED, scramble
from linkloom.llm.rows import wrap_in_struct, document_key
from linkloom.plans.lineage import materialize, materialize_to_parquet, tally
from linkloom.plans.ordering import with_running_totals
from linkloom.plans.skew import LookupTable, explode_range, lookup

ADDED_COLUMNS = ["n_tokens", "weight", "exponent", "epoch", "token_offset", "position"]
WORD_PATTERN = r"[^\x09-\x0D\x20]+"
# Each pass over the sources covers several bisection steps by evaluating every possible midpoint.
BISECTIONS_PER_PASS = 5
SEARCH_PASSES = 4
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for a source mixture.

    `entropy` is the target entropy of the weights, as a fraction of the uniform entropy. No source
    is repeated more than `max_epochs` times, even if the entropy target is then missed. `size` is
    the number of tokens to sample, as a multiple of the corpus token count.
    """

    entropy: float = 0.999
    max_epochs: float = 4.0
    size: float = 1.0

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1 or not 0 < self.size <= self.max_epochs:
            raise SettingsError(
                "the entropy must be from 0 to 1, and the size within the epochs"
            )

    def exponent(self, sources: DataFrame) -> float:
        """Bisect for the smallest exponent at which neither `entropy` nor `max_epochs` is exceeded.

        Entropy and epochs both decrease as the exponent increases. Returns 1 if even the natural
        distribution is more uniform than the target. `sources` must be materialised and have a
        positive `tokens` count per source.
        """
        low, high = 0.0, 1.0
        for _ in range(SEARCH_PASSES):
            step = (high - low) / 2**BISECTIONS_PER_PASS
            candidates = [low + step * i for i in range(2**BISECTIONS_PER_PASS)]
            infeasible = self._too_flat(sources, candidates)
            if not infeasible:
                return low
            low, high = max(infeasible), max(infeasible) + step
        return high

    def _too_flat(self, sources: DataFrame, exponents: list[float]) -> list[float]:
        raw_weight = F.pow("tokens", "exponent")
        total = F.sum(raw_weight)
        min_tokens = F.min("tokens")
        entropy = (
            F.log(total)
            - F.col("exponent") * F.sum(raw_weight * F.log("tokens")) / total
        )
        epochs = (
            self.size
            * F.sum("tokens")
            * F.pow(min_tokens, "exponent")
            / (total * min_tokens)
        )
        target_entropy = self.entropy * F.log(F.count("*")) + ROUNDING_TOLERANCE
        exceeds_limits = (entropy > target_entropy) | (epochs > self.max_epochs)
        candidates = sources.select(
            "tokens", F.explode(F.lit(exponents)).alias("exponent")
        )
        results = (
            candidates.groupBy("exponent")
            .agg(exceeds_limits.alias("too_flat"))
            .collect()
        )
        return [row.exponent for row in results if row.too_flat]


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    *,
    tokens: Column | None = None,
    block_tokens: int = 100_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build the mixture, returning one row for each time a document is sampled.

    Adds `n_tokens`, the source's `weight`, `exponent`, `epoch` (zero-based), `token_offset` (tokens
    taken from the source before this row) and `position` (that offset as a fraction of the source's
    budget). When sorted by position, any contiguous range has the sources in proportion to their
    weights. Each source meets its budget to within half a document. `tokens` is the expression for
    a document's token count and defaults to its word count.

    Every document counts as at least one token, even with null or empty text. A null `source` is
    treated as a separate source. Duplicate rows and rows with a null `doc_id` are ordinary
    documents. Empty input produces no rows. The result is deterministic for a given input and seed.
    Other columns pass through unless their names conflict with an output column.
    """
    if block_tokens < 1:
        raise SettingsError("a block needs at least one token")
    token_count = (
        F.regexp_count("text", F.lit(WORD_PATTERN)) if tokens is None else tokens
    )
    rows = wrap_in_struct(
        docs,
        ADDED_COLUMNS,
        source=F.struct("source"),
        draw=scramble(seed, document_key()),
        n_tokens=F.greatest(token_count.cast("long"), F.lit(1)),
    )
    doc_sizes = materialize_to_parquet(rows.drop("row"))
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    )
    budgets = LookupTable.of(_compute_token_budgets(sources, config, block_tokens))
    schedule = _schedule_block_epochs(
        _assign_blocks(doc_sizes, budgets, doc_sizes), budgets, seed
    )

    block_window = Window.partitionBy("source", "block_id").orderBy("draw")
    offset_in_block = F.sum("n_tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    block_docs = _assign_blocks(rows, budgets, doc_sizes).withColumn(
        "within", F.coalesce(offset_in_block, F.lit(0))
    )
    # Blocks are evenly sized and already partitioned by the window, so this join shuffles no text.
    return (
        block_docs.join(schedule.hint("merge"), ["source", "block_id"])
        .withColumn("token_offset", F.col("block_offset") + F.col("within"))
        .where(F.col("token_offset") + F.col("n_tokens") / 2 <= F.col("budget"))
        .withColumn("position", F.col("token_offset") / F.col("budget"))
        .select("row.*", *ADDED_COLUMNS)
    )


def resample(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Run `mix_sources` and return exactly the input columns, regardless of their names."""
    required_columns = {name: F.col(name) for name in ("doc_id", "text", "source")}
    return mix_sources(wrap_in_struct(docs, **required_columns), config).select("row.*")


def _compute_token_budgets(
    sources: DataFrame, config: MixtureConfig, block_tokens: int
) -> DataFrame:
    """Add each source's `weight`, token `budget` and number of `blocks`."""
    exponent = config.exponent(sources)
    raw_weight = F.pow("tokens", exponent)
    totals = tally(sources, power=F.sum(raw_weight), tokens=F.sum("tokens"))
    weight = raw_weight / F.lit(totals["power"])
    budget = F.round(weight * config.size * F.lit(totals["tokens"]))
    return sources.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "budget": F.least(budget, F.col("tokens") * config.max_epochs).cast("long"),
            "blocks": F.ceil(F.col("tokens") / block_tokens),
        }
    )


def _assign_blocks(
    df: DataFrame, budgets: LookupTable, doc_sizes: DataFrame
) -> DataFrame:
    joined_df = lookup(
        df, budgets.select("source", "blocks"), "source", skew_of=doc_sizes
    )
    return joined_df.withColumn("block_id", F.pmod("draw", "blocks")).drop("blocks")


def _schedule_block_epochs(
    doc_sizes: DataFrame, budgets: LookupTable, seed: int
) -> DataFrame:
    """Return a row per block and `epoch` whose starting token, `block_offset`, is within budget."""
    blocks = doc_sizes.groupBy("source", "block_id").agg(
        F.sum("n_tokens").alias("size")
    )
    epochs = F.greatest(F.ceil(F.col("budget") / F.col("tokens")), F.lit(1))
    block_epochs = lookup(materialize(blocks), budgets, "source").withColumn(
        "epoch", explode_range(epochs)
    )
    sort_keys = ["epoch", scramble(seed, "source", "epoch", "block_id"), "block_id"]
    return (
        with_running_totals(block_epochs, sort_keys, ["source"], spent=F.col("size"))
        .withColumn("block_offset", F.col("spent") - F.col("size"))
        .where(F.col("block_offset") < F.col("budget"))
        .select(
            "source",
            "block_id",
            "epoch",
            "block_offset",
            "budget",
            "weight",
            "exponent",
        )
    )
