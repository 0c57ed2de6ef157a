"""Train one perceptron per group, with results identical to sequential training.

Small groups are trained in parallel after one shuffle. Large groups are trained in rounds. In each
round, a distributed screening pass drops the examples whose margin is large enough that they stay
correctly classified while the weights rotate by a small angle. One task then trains sequentially
on a bounded number of the remaining candidates. The dropped examples would not have triggered an
update, so the weights are bitwise identical.

When a group is almost linearly separable, its candidates soon fit in one task and a single round
covers many epochs. Otherwise, the rest of the epoch is materialized in training order and each
round reads only its own partitions, so an epoch costs a constant number of passes regardless of
group size.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    hypot,
    lit,
    nanvl,
    sin,
    struct,
    try_divide,
    when,
)

from tallyfit.functions import linear
from tallyfit.functions import perceptron_rule as rule
from tallyfit.functions.factors import as_matrix
from tallyfit.functions.randomness import random_key, unit_interval
from tallyfit.operators.ranking import top_k_per_group
from tallyfit.operators.skew import (
    join_by_group,
    null_safe_join,
    sample_range_boundaries,
    range_index,
    split_by_group_size,
    task_count_for_table,
)
from tallyfit.sources.scratch import materialize, materialize_step

MAX_EPOCHS = 200

# Examples per task: the size limit for a small group, and a large group's first-round capacity.
TASK_ROWS = 250_000

# While a group's candidates do not fit, round capacity doubles up to this multiple of task_rows.
_MAX_GROWTH = 8

# A round that holds all candidates is budgeted at least this many example visits per task row.
_VISITS_PER_TASK_ROW = 40

# A round allows the weights to drift orthogonally by at least this many average-sized updates.
_MIN_SLACK = 3.0

# Number of sampled examples used to pick a round's cutoff key, which sizes it within about 5%.
_MARKERS_PER_SEGMENT = 400

# Maximum number of sort key ranges used to build segments.
_MAX_RANGES = 50_000


def fit_perceptrons(
    examples: DataFrame,
    design: Sequence[Column],
    by: Sequence[str],
    start: DataFrame | None = None,
    *,
    shuffle_seed: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Fit a perceptron to each group.

    Returns one row per group: ``n_train``, the weights, ``n_updates``, ``n_epochs`` and
    ``converged``.

    Each epoch processes the examples by ascending ``example_id``, or in a new random order if
    ``shuffle_seed`` is given. Training stops after an epoch with no updates or at ``max_epochs``.

    Weights are initialized to zero unless ``start`` provides one initial model per group. In that
    case only its groups are trained, and its extra columns are passed through.
    """
    trainer = _PerceptronTrainer(
        list(by), len(design), shuffle_seed, max_epochs, task_rows
    )
    signed_features = [(col("y") * feature).cast("double") for feature in design]
    columns = {
        "id": col("example_id").cast("bigint"),
        **linear.named_weights(signed_features, "s"),
    }
    signed_df = examples.withColumns(columns).select(*by, *columns)

    small_groups_df, large_groups_df = split_by_group_size(
        signed_df, by, task_rows, spread_by="id"
    )
    trained_df = trainer.train_whole(small_groups_df, start)
    if large_groups_df is not None:
        trained_df = trained_df.unionByName(
            trainer.train_in_stretches(large_groups_df, start)
        )

    weights = (weight.alias(name) for name, weight in trainer.current_weights().items())
    metric_cols = ("progress.n_updates", "progress.n_epochs", "progress.converged")
    return trained_df.select("*", *weights, *metric_cols).drop("progress")


@dataclass(frozen=True)
class _PerceptronTrainer:
    """Trains perceptrons on signed examples, whose features are multiplied by the label.

    Input rows have the group columns, an ``id`` and the signed features ``s0``, ``s1``, etc.
    """

    by: list[str]
    width: int
    seed: int | None
    max_epochs: int
    task_rows: int

    @property
    def step_names(self) -> list[str]:
        return linear.weight_names(self.width, "s")

    @property
    def full_capacity(self) -> int:
        return _MAX_GROWTH * self.task_rows

    @property
    def unfinished(self) -> Column:
        return ~col("progress.converged") & (col("progress.n_epochs") < self.max_epochs)

    def current_weights(self) -> dict[str, Column]:
        return linear.named_weights(
            [col("progress.weights")[i] for i in range(self.width)]
        )

    def train_whole(self, signed_df: DataFrame, start: DataFrame | None) -> DataFrame:
        """Train groups of at most ``task_rows`` examples, with many groups per Arrow batch."""
        width = self.width
        seed = self.seed
        max_epochs = self.max_epochs

        @arrow_udf(rule.TRAINING_STATE_TYPE)
        def train(examples: pa.Array, initial_states: pa.Array) -> pa.Array:
            ids, *features = (
                field.to_numpy() for field in examples.flatten().flatten()
            )
            initial_weights = as_matrix(initial_states.field("weights"), width)
            group_sizes = examples.value_lengths().to_numpy()
            final_states = rule.train_groups(
                initial_weights, group_sizes, ids, np.stack(features), seed, max_epochs
            )
            return pa.array(
                [state._asdict() for state in final_states], initial_states.type
            )

        examples = collect_list(struct("id", *self.step_names))
        groups_df = (
            signed_df.repartition(task_count_for_table(signed_df), *self.by)
            .groupBy(self.by)
            .agg(count("*").alias("n_train"), examples.alias("examples"))
        )
        initialized_df = self._begin(groups_df, start)
        return initialized_df.withColumn(
            "progress", train("examples", "progress")
        ).drop("examples")

    def train_in_stretches(
        self, signed_df: DataFrame, start: DataFrame | None
    ) -> DataFrame:
        """Train groups of any size in synchronized rounds."""
        signed_df = materialize(
            signed_df.withColumn("length", _l2_norm(map(col, self.step_names)))
        )
        groups_df = signed_df.groupBy(self.by).agg(
            count("*").alias("n_train"),
            avg("length").alias("stride"),
            lit(_MIN_SLACK).alias("leeway"),
            lit(False).alias("overflows"),
        )
        states_df = materialize(self._begin(groups_df, start))
        capacity = self.task_rows
        spark = signed_df.sparkSession
        n_materialized = signed_df.count()
        while (
            n_active := states_df.where(self.unfinished)
            .agg(F.sum("n_train"))
            .first()[0]
        ):
            if 2 * n_active <= n_materialized:
                active_groups_df = states_df.where(self.unfinished).select(self.by)
                signed_df = materialize(
                    join_by_group(
                        signed_df, active_groups_df, self.by, "id", "left_semi"
                    )
                )
                n_materialized = n_active
            states_df = materialize_step(
                spark, partial(self._advance, signed_df, states_df, capacity)
            )
            capacity = min(2 * capacity, self.full_capacity)
        return states_df.drop("stride", "leeway", "overflows")

    def _advance(
        self, signed_df: DataFrame, states_df: DataFrame, capacity: int
    ) -> DataFrame:
        """Run one round over all rows; groups that overflow at full capacity finish their epoch."""
        updated_df = self._stretch(
            signed_df, states_df.where(self.unfinished), capacity
        )
        if capacity == self.full_capacity:
            updated_df = materialize(updated_df)
            overflows_mid_epoch = col("overflows") & col("progress.cursor").isNotNull()
            if not updated_df.where(overflows_mid_epoch).isEmpty():
                epoch_finished_df = self._finish_epoch(
                    signed_df, updated_df.where(overflows_mid_epoch)
                )
                updated_df = updated_df.where(~overflows_mid_epoch).union(
                    epoch_finished_df
                )
        return states_df.where(~self.unfinished).union(updated_df)

    def _finish_epoch(self, signed_df: DataFrame, states_df: DataFrame) -> DataFrame:
        """Finish the current epoch, reading only a window of its segments per round.

        The window doubles when all groups complete it and halves otherwise, so rows are read a
        constant number of times on average and segments with no updates take few rounds.
        """
        segments_df, n_segments = self._segments(signed_df, states_df)
        window_start, window_size = 0, 1
        while window_start < n_segments:
            window_df = segments_df.where(
                col("segment").between(window_start, window_start + window_size - 1)
            )
            run_round = partial(
                self._stretch,
                window_df,
                states_df,
                self.full_capacity,
                screen=window_size > 1,
            )
            states_df = materialize_step(signed_df.sparkSession, run_round)
            if states_df.where(col("overflows") | col("progress.strayed")).isEmpty():
                window_start = window_start + window_size
                window_size = 2 * window_size
            else:
                window_size = max(window_size // 2, 1)
        end_of_epoch_state = (
            col("progress")
            .withField("n_epochs", col("progress.n_epochs") + 1)
            .withField("converged", ~col("progress.corrected"))
            .withField("cursor", lit(None).cast("bigint"))
            .withField("corrected", lit(False))
        )
        return states_df.withColumn("progress", end_of_epoch_state)

    def _segments(
        self, signed_df: DataFrame, states_df: DataFrame
    ) -> tuple[DataFrame, int]:
        """Materialize the epoch's remaining examples, partitioned by ``segment``.

        Within a group, a segment holds consecutive examples that fit in one task. Returns the
        DataFrame and the number of segments.
        """
        cursors_df = states_df.select(*self.by, "progress.n_epochs", "progress.cursor")
        keyed_df = join_by_group(signed_df, cursors_df, self.by, "id").withColumn(
            "key", self._visiting_key()
        )
        remaining_df = materialize(
            keyed_df.where(col("key") > col("cursor")).drop("n_epochs", "cursor")
        )
        n_ranges = min(8 * remaining_df.count() // self.full_capacity, _MAX_RANGES)
        boundaries = sample_range_boundaries(remaining_df, "key", n_ranges)
        with_range_df = remaining_df.withColumn(
            "range", range_index(col("key"), boundaries)
        )

        row_offset = F.sum("count").over(
            Window.partitionBy(self.by).orderBy("range")
        ) - col("count")
        segment = (
            (row_offset / (0.75 * self.full_capacity)).cast("int").alias("segment")
        )
        join_keys = [*self.by, "range"]
        segment_lookup_df = materialize(
            with_range_df.groupBy(join_keys).count().select(*join_keys, segment)
        )
        with_segment_df = join_by_group(
            with_range_df, segment_lookup_df, join_keys, "id"
        ).drop("range")
        partitioned_df = materialize(
            with_segment_df.hint("rebalance", "segment"), "segment"
        )
        return (
            partitioned_df,
            segment_lookup_df.agg(F.max("segment") + 1).first()[0] or 0,
        )

    def _begin(self, groups_df: DataFrame, start: DataFrame | None) -> DataFrame:
        """Initialize each group's training state in the ``progress`` column."""
        weight_cols = linear.weight_names(self.width)
        if start is None:
            groups_df = groups_df.withColumns(dict.fromkeys(weight_cols, lit(0.0)))
        else:
            groups_df = null_safe_join(groups_df, start, self.by)
        initial_state = struct(
            *map(lit, rule.TrainingState(weights=array(weight_cols)))
        )
        return groups_df.withColumn(
            "progress", initial_state.cast(rule.TRAINING_STATE_TYPE)
        ).drop(*weight_cols)

    def _stretch(
        self,
        signed_df: DataFrame,
        states_df: DataFrame,
        capacity: int,
        screen: bool = True,
    ) -> DataFrame:
        """Run one training round on up to roughly ``capacity`` candidate examples per group.

        Input with a ``segment`` column is only a window of the epoch, so the epoch is not ended.
        """
        slack = col("leeway")
        is_window = "segment" in signed_df.columns
        rotation = try_divide(
            slack * col("stride"), _l2_norm(self.current_weights().values())
        )
        max_rotation = when(lit(screen) & (rotation > 0) & (rotation < 1), rotation)
        with_rotation_df = states_df.drop("overflows").withColumn(
            "max_turn", max_rotation
        )

        candidates_df = self._doubtful(
            signed_df,
            with_rotation_df,
            col("key") if is_window else self._visiting_key(),
        )
        candidates_df = candidates_df.where("ahead") if is_window else candidates_df
        overflows_df = materialize(self._overflows(candidates_df, capacity))
        within_cutoff = col("ahead") & coalesce(
            col("key") <= col("last_key"), lit(True)
        )
        with_cutoff_df = join_by_group(
            candidates_df, overflows_df, self.by, "id", "left"
        )
        selected_df = with_cutoff_df.where(col("overflows").isNull() | within_cutoff)

        round_states_df = null_safe_join(
            with_rotation_df, overflows_df, self.by, "left"
        ).fillna({"overflows": False})
        next_slack = when(col("progress.strayed"), 4 * slack).otherwise(
            greatest(slack / 2, lit(_MIN_SLACK))
        )
        updated_df = self._replay(round_states_df, selected_df, is_window)
        return updated_df.withColumn("leeway", next_slack).select(states_df.columns)

    def _doubtful(
        self, signed_df: DataFrame, states_df: DataFrame, sort_key: Column
    ) -> DataFrame:
        """Return the examples that may be misclassified if the weights rotate up to ``max_turn``.

        Adds the sort ``key`` and an ``ahead`` flag for examples not yet processed in this epoch.
        """
        weights = self.current_weights()
        margin_threshold = (sin("max_turn") + 1e-12) * _l2_norm(weights.values())
        screening_params_df = states_df.withColumns(weights).select(
            *self.by,
            *weights,
            margin_threshold.alias("slope"),
            "progress.n_epochs",
            "progress.cursor",
        )
        margin = nanvl(linear.score([*map(col, self.step_names)]), lit(0.0))
        return (
            join_by_group(signed_df, screening_params_df, self.by, spread_by="id")
            .where(col("slope").isNull() | (margin <= col("slope") * col("length")))
            .withColumn("key", sort_key)
            .withColumn("ahead", col("cursor").isNull() | (col("key") > col("cursor")))
        )

    def _visiting_key(self) -> Column:
        seed = self.seed

        @arrow_udf("bigint")
        def compute_sort_keys(ids: pa.Array, epochs: pa.Array) -> pa.Array:
            return pa.array(
                rule.epoch_sort_keys(ids.to_numpy(), epochs.to_numpy(), seed)
            )

        return col("id") if seed is None else compute_sort_keys("id", "n_epochs")

    def _overflows(self, candidates_df: DataFrame, capacity: int) -> DataFrame:
        """Use a sample to find the groups that exceed ``capacity``, and each one's cutoff key.

        The cutoff ``last_key`` is null if at least the rest of the current epoch fits.
        """
        sample_size = min(_MARKERS_PER_SEGMENT, capacity)
        is_sampled = (
            unit_interval(random_key(0, "stretch", "id")) < sample_size / capacity
        )
        sample_df = candidates_df.where(is_sampled).select(*self.by, "ahead", "key")
        ranked_df = top_k_per_group(
            sample_df, self.by, [desc("ahead"), "key"], sample_size
        )
        last_key = when(col("ahead"), col("key")).alias("last_key")
        cutoffs_df = ranked_df.where(col("place") == sample_size)
        return cutoffs_df.select(*self.by, lit(True).alias("overflows"), last_key)

    def _replay(
        self, states_df: DataFrame, signed_df: DataFrame, is_window: bool
    ) -> DataFrame:
        """Update each group's ``progress`` by training sequentially on this round's examples."""
        seed = self.seed
        feature_cols = self.step_names
        max_epochs = self.max_epochs
        visit_budget = _VISITS_PER_TASK_ROW * self.task_rows

        def train_group(state: pa.Table, examples: pa.Table) -> pa.Table:
            (row,) = state.to_pylist()
            current_state = rule.TrainingState(**row["progress"])
            ids, *features = (
                examples[name].to_numpy() for name in ["id", *feature_cols]
            )
            # Weights rotate less as they grow, so it is worth rescreening periodically.
            n_epochs = max(
                1, 3 * current_state.n_epochs, visit_budget // max(len(ids), 1)
            )
            last_epoch = min(
                max_epochs,
                current_state.n_epochs + (1 if row["overflows"] else n_epochs),
            )
            last_key = row["last_key"]
            if is_window and last_key is None:
                sort_keys = rule.epoch_sort_keys(ids, current_state.n_epochs, seed)
                last_key = int(sort_keys.max(initial=current_state.cursor))
            limits = last_epoch, last_key, row["max_turn"]
            new_state = rule.resume_training(
                current_state, ids, np.stack(features), seed, *limits
            )
            return pa.Table.from_pylist(
                [{**row, "progress": new_state._asdict()}], state.schema
            )

        examples = signed_df.select(*self.by, "id", *feature_cols).groupBy(self.by)
        return (
            states_df.groupBy(self.by)
            .cogroup(examples)
            .applyInArrow(train_group, states_df.schema)
        )


def _l2_norm(vector: Iterable[Column]) -> Column:
    return reduce(hypot, vector, lit(0.0))
