"""Bin-pack pieces into sequences with a grouping genetic algorithm (Falkenauer, 1996).

Pieces are hash-partitioned into shards, each a bin-packing problem of bounded size. Each shard is
optimised with an island model: several *islands* evolve in separate tasks, and between epochs each
island's best packing migrates to the next. A packing is an array of bin ids, one per piece, with
pieces sorted by descending length.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orderlake.llm.arrays import matrix_to_column
from orderlake.sources.scratch import save

_PACKING_SCHEMA = "shard long, island int, lengths array<int>, bins array<int>, n_bins long, fill long"
# Per-child limits on bins injected from the donor parent and low-fill bins removed by mutation.
_INJECTED_BINS = 8
_MUTATED_BINS = 4


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. An island stops early on reaching the bin count's lower bound."""

    shard_pieces: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children_per_epoch: int = 40


def pack_sequences(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Pack rows by ``length``, adding or overwriting ``sequence_id`` and ``offset``.

    Pieces are contiguous from offset 0, and no sequence exceeds ``capacity``. A shard never uses
    more sequences than best-fit decreasing would. Duplicate rows are preserved. A length that is
    null or outside the range 1 to ``capacity`` raises an error.
    """
    is_valid_length = col("length").between(1, capacity)
    length_error = raise_error(lit(f"Lengths must lie between 1 and {capacity}"))
    df = save(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("piece"),
            when(is_valid_length, col("length").cast("int"))
            .otherwise(length_error)
            .alias("length"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    n_shards = df.count() // config.shard_pieces + 1
    df = df.withColumn("shard", pmod(xxhash64("serial"), lit(n_shards)))

    # Every step is partitioned by shard, so the pieces and their payloads are shuffled only once.
    length_window = Window.partitionBy("shard").orderBy(desc("length"), "serial")
    ranked = df.withColumn("pos", row_number().over(length_window) - 1)
    packed = ranked.join(_find_best_packings(df, n_shards, capacity, config), "shard")
    sequence_id = get("bins", "pos").cast("long") * n_shards + col("shard")
    packed = packed.withColumn("sequence_id", sequence_id)
    end_offset = F.sum("length").over(
        Window.partitionBy("shard", "sequence_id").orderBy("pos")
    )
    return packed.select(
        "piece.*", "sequence_id", (end_offset - col("length")).alias("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


class Island:
    """Evolves a population of packings. ``lengths`` must be sorted in descending order."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: list[int]):
        self.lengths, self.capacity = lengths, capacity
        self.random = np.random.default_rng(seed)
        self.fewest_bins = max(
            -(-lengths.sum() // capacity), (2 * lengths > capacity).sum()
        )

    def evolve(
        self, packings: list[np.ndarray], population_size: int, n_children: int
    ) -> list[np.ndarray]:
        """Evolve with elitism and return the top ``population_size`` packings, best first."""
        packings = packings or [
            self.founder(0.2 if i else 0) for i in range(population_size)
        ]
        population = {self.cost(packing): packing for packing in packings}
        for _ in range(n_children):
            costs = sorted(population)[:population_size]
            if costs[0][0] == self.fewest_bins:
                break
            first, second = self.random.choice(len(costs), 2, replace=len(costs) < 2)
            child = self.crossover(population[costs[first]], population[costs[second]])
            population = {self.cost(child): child} | {
                cost: population[cost] for cost in costs
            }
        return [population[cost] for cost in sorted(population)[:population_size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return (bin count, negated sum of squared loads); lower is better.

        Ties on bin count favour uneven loads, which are closer to freeing a bin.
        """
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def founder(self, noise: float) -> np.ndarray:
        """Build an initial packing by best-fit decreasing, perturbing the order by ``noise``."""
        noisy_lengths = self.lengths * self.random.lognormal(
            0, noise, len(self.lengths)
        )
        return self.best_fit(
            np.full(len(noisy_lengths), -1), np.argsort(-noisy_lengths, kind="stable")
        )

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled ``donor`` bins, removing the ``receiver`` bins that held their pieces.

        Mutation also removes some low-fill bins. Displaced pieces are reinserted by best fit.
        """
        receiver_loads = self.loads(receiver)
        donor_loads = self.loads(donor)
        well_filled_bins = np.flatnonzero(donor_loads >= donor_loads.mean())
        selected_bins = self.random.choice(
            well_filled_bins, self.random.integers(_INJECTED_BINS) + 1
        )
        is_injected = np.isin(donor, selected_bins)
        is_removed = np.zeros(len(receiver_loads), bool)
        is_removed[receiver[is_injected]] = True
        low_fill_bins = np.argsort(receiver_loads, kind="stable")[: 4 * _MUTATED_BINS]
        is_removed[self.random.choice(low_fill_bins, _MUTATED_BINS)] = True
        child = np.where(
            is_injected,
            donor + len(receiver_loads),
            np.where(is_removed[receiver], -1, receiver),
        )
        return self.best_fit(child, np.flatnonzero(child < 0))

    def best_fit(self, packing: np.ndarray, unassigned: np.ndarray) -> np.ndarray:
        """Place each unassigned piece in the tightest bin that fits, then renumber bins from 0."""
        loads = self.loads(packing)
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        bins_by_space = sorted(
            zip((self.capacity - loads[open_bins]).tolist(), open_bins.tolist())
        )
        n_bins, assignments = len(loads), []
        for length in self.lengths[unassigned].tolist():
            if (pos := bisect_left(bins_by_space, (length,))) < len(bins_by_space):
                free_space, bin_id = bins_by_space.pop(pos)
            else:
                free_space = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            assignments.append(bin_id)
            if free_space > length:
                insort(bins_by_space, (free_space - length, bin_id))
        packing[unassigned] = assignments
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]

    def loads(self, packing: np.ndarray) -> np.ndarray:
        """Return the total length in each bin, ignoring unassigned pieces (bin -1)."""
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)


def _find_best_packings(
    pieces: DataFrame, n_shards: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return the best ``bins`` per ``shard``. Islands are seeded, so retries are deterministic."""

    def make_epoch_fn(epoch: int):
        def evolve_island(population: pa.Table) -> pa.Table:
            shard = population["shard"][0].as_py()
            island_id = population["island"][0].as_py()
            lengths = population["lengths"][0].values.to_numpy()
            island = Island(lengths, capacity, [shard, island_id, epoch])
            initial_packings = [
                bins.values.to_numpy() for bins in population["bins"].drop_null()
            ]
            initial_packings.sort(key=np.ndarray.tobytes)
            packings = island.evolve(
                initial_packings, config.population, config.children_per_epoch
            )
            target_islands = [island_id] * len(packings) + [
                (island_id + 1) % config.islands
            ]
            packings.append(packings[0])
            n_bins, fill = zip(*map(island.cost, packings))
            columns = {
                "shard": [shard] * len(target_islands),
                "island": pa.array(target_islands, pa.int32()),
                "lengths": matrix_to_column(np.tile(lengths, (len(target_islands), 1))),
                "bins": matrix_to_column(np.array(packings)),
            }
            return pa.table({**columns, "n_bins": n_bins, "fill": fill})

        return evolve_island

    lengths = sort_array(collect_list("length"), asc=False).alias("lengths")
    islands = explode(sequence(lit(0), lit(config.islands - 1))).alias("island")
    null_bins = lit(None).cast("array<int>").alias("bins")
    packings = (
        pieces.groupBy("shard")
        .agg(lengths)
        .select("shard", islands, "lengths", null_bins)
    )
    # Islands are small but CPU-heavy. Repartition explicitly, or Spark would coalesce them by size.
    shuffle_partitions = int(
        pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_tasks = min(n_shards * config.islands, shuffle_partitions)
    for epoch in range(config.epochs):
        by_island = packings.repartition(n_tasks, "shard", "island").groupBy(
            "shard", "island"
        )
        packings = by_island.applyInArrow(make_epoch_fn(epoch), _PACKING_SCHEMA)
    best = F.min(struct("n_bins", "fill", "bins"))
    return packings.groupBy("shard").agg(best["bins"].alias("bins"))
