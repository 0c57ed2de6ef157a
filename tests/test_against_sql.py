"""Compare every query that has a SQL equivalent against DuckDB on each test dataset."""

import pytest

from tallyfit.plans import (
    baskets,
    baskets_sql,
    models,
    models_sql,
    points,
    points_sql,
    statistics,
    statistics_sql,
    streams,
    streams_sql,
    text,
    text_sql,
)
from tests.support import assert_matches_sql

QUERIES = {
    text.drop_blank_lines: text_sql.NON_BLANK_LINES,
    text.tokenize_words: text_sql.WORD_TOKENS,
    text.word_initials: text_sql.WORD_INITIALS,
    text.filter_initials: text_sql.ALLOWED_WORDS,
    text.initial_counts: text_sql.INITIAL_COUNTS,
    text.word_counts: text_sql.WORD_COUNTS,
    text.top_words_by_initial: text_sql.TOP_WORDS_BY_INITIAL,
    text.top_word_pairs: text_sql.TOP_WORD_PAIRS,
    text.initial_shares_by_language: text_sql.INITIAL_SHARES_BY_LANGUAGE,
    baskets.parse_transactions: baskets_sql.TRANSACTIONS,
    baskets.transaction_rejects: baskets_sql.REJECTED_LINES,
    baskets.ingest_audit: baskets_sql.INGEST_AUDIT,
    baskets.basket_pairs: baskets_sql.PAIRS_PER_LINE,
    baskets.pair_counts: baskets_sql.PAIR_COUNTS,
    baskets.top_pair: baskets_sql.TOP_PAIR,
    baskets.order_top_pairs: baskets_sql.ORDER_TOP_PAIRS,
    baskets.top_pairs_by_shop: baskets_sql.TOP_PAIRS_BY_SHOP,
    baskets.pair_rules: baskets_sql.PAIR_RULES,
    baskets.item_partners: baskets_sql.ITEM_PARTNERS,
    baskets.partner_backtest_job: baskets_sql.PARTNER_BACKTEST,
    baskets.basket_size_profile: baskets_sql.BASKET_SIZE_PROFILE,
    baskets.frequent_itemsets: baskets_sql.FREQUENT_ITEMSETS,
    baskets.merge_count_parts: baskets_sql.MERGED_COUNTS,
    points.add_bias: points_sql.VECTORS_WITH_BIAS,
    points.quadratic_features: points_sql.QUADRATIC_FEATURES,
    points.line_from_points: points_sql.LINES_THROUGH_POINTS,
    points.radial_label: points_sql.RADIAL_LABELS,
    models.linear_predict: models_sql.RING_PREDICTIONS,
    models.predict_by_group: models_sql.CURRENT_PREDICTIONS,
    models.classification_error: models_sql.CLASSIFICATION_ERRORS,
    models.mean_metrics: models_sql.MEAN_TEST_ERRORS,
    models.mean_weights: models_sql.MEAN_WEIGHTS,
    models.averaged_model_error: models_sql.AVERAGED_MODEL_ERRORS,
    models.noisy_error_rate: models_sql.NOISY_ERROR_RATES,
    models.model_selection_bias: models_sql.CHOSEN_MODELS,
    models.model_agreement: models_sql.MODEL_AGREEMENT,
    statistics.success_rates: statistics_sql.SUCCESS_RATES,
    statistics.group_first: statistics_sql.FIRST_COINS,
    statistics.group_min: statistics_sql.LOWEST_COINS,
    statistics.density_histogram: statistics_sql.DENSITY_HISTOGRAMS,
    statistics.normal_fit_curve: statistics_sql.NORMAL_CURVES,
    statistics.hoeffding_check: statistics_sql.HOEFFDING_CHECK,
    statistics.most_deviant_coin: statistics_sql.MOST_DEVIANT_COINS,
    statistics.conditional_probability: statistics_sql.CONDITIONAL_PROBABILITIES,
    statistics.zero_hit_probability: statistics_sql.ZERO_HIT_PROBABILITIES,
    statistics.agreement_matrix: statistics_sql.AGREEMENT_MATRIX,
    statistics.agreement_scores: statistics_sql.AGREEMENT_SCORES,
    statistics.best_hypothesis: statistics_sql.BEST_HYPOTHESES,
    statistics.hypothesis_score_job: statistics_sql.AGREEMENT_LEVELS,
    streams.stream_initial_counts: streams_sql.HOURLY_INITIAL_COUNTS,
    streams.stream_word_counts: streams_sql.WORD_TOTALS,
    streams.stream_transaction_ingest: streams_sql.INGESTED_LINES,
    streams.stream_top_pair: streams_sql.DAILY_TOP_PAIRS,
    streams.stream_selection_rates: streams_sql.SERIES_RATES,
    streams.stream_model_error: streams_sql.DAILY_MODEL_ERRORS,
}


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(result_of, data_dir, query):
    assert_matches_sql(result_of(query), QUERIES[query], data_dir)
