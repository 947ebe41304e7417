"""DuckDB SQL equivalents of the :mod:`airshed.plans.training` queries that do not fit a model."""

from airshed.plans.inputs_sql import (
    SPLIT_BUCKET,
    SERIES,
    expand_template,
    finite_or_null,
    filter_finite,
)

_METRICS = ("train_r2", "test_r2", "test_rmse", "test_mae")

_FLAGGED_RESULTS = f"""
select *,
    coalesce(train_r2 > 0.98, false) as high_train_r2,
    coalesce(train_r2 - test_r2 > 0.15, false) as large_gap,
    coalesce(test_r2 < 0.6 and train_r2 > 0.8, false) as poor_generalization,
    coalesce(cv_std > 0.1, false) as unstable_cv,
    coalesce(loss_ratio > 1.3, false) as loss_gap,
    not (high_train_r2 or large_gap or poor_generalization or unstable_cv or loss_gap) as is_healthy
from (
    select result_id, training_id, station_id, model_type, model_name,
        {expand_template(f"{finite_or_null('@')} as @", _METRICS)},
        case when model_type = 'classical' then list_stddev_pop({filter_finite("cv_scores")}) end
        as cv_std,
        list_min({filter_finite("train_losses")}) as train_loss,
        list_min({filter_finite("val_losses")}) as val_loss,
        case when model_type = 'network' and train_loss + val_loss is not null
            then if(train_loss > 0, val_loss / train_loss, 1) end as loss_ratio
    from training_results qualify row_number() over (partition by result_id) = 1)"""

TRAIN_TEST_SPLIT = f"""
select station_id, datetime, us_aqi, {SPLIT_BUCKET} as bucket, if(bucket < 20, 'test', 'train') as split,
    case when bucket >= 20 then bucket % 5 end as fold
from ({SERIES}) where us_aqi is not null"""

OVERFIT_FLAGS = f"""
select result_id, training_id, model_name, cv_std, loss_ratio, high_train_r2, large_gap,
    poor_generalization, unstable_cv, loss_gap, is_healthy
from ({_FLAGGED_RESULTS})"""

MODEL_LEADERBOARD = f"""
select result_id, training_id, station_id, model_type, model_name, test_r2, test_rmse, test_mae,
    is_healthy,
    row_number() over (
        partition by training_id, model_type
        order by test_r2 is null, not is_healthy, test_r2 desc, result_id)::int as model_rank,
    model_rank = 1 as is_best
from ({_FLAGGED_RESULTS})"""

TRAINING_ADVICE = f"""
select station_id, training_id, count(*) as candidates,
    count(*) filter (not is_healthy) as unhealthy_candidates,
    max(test_r2) as best_test_r2, min(test_rmse) as best_test_rmse,
    coalesce(best_test_r2 < 0.7, false) as weak_fit, unhealthy_candidates > 0 as overfitting,
    coalesce(best_test_rmse > 20, false) as high_error
from ({_FLAGGED_RESULTS}) where model_type = 'classical' group by station_id, training_id"""
