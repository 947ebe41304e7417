from dataclasses import replace

import numpy as np
import pytest

from airshed.models.model import predict_all
from airshed.models.scoring import ModelSet
from airshed.sources.registry import iter_model_pages
from airshed.sources.tables import read_table
from tests.support import (
    NAN,
    get_data_dir,
    make_hourly_df,
    make_linear_model,
    table,
    values,
)


def make_model_pair(classical_r2=None, network_r2=None):
    classical = replace(make_linear_model(10), metrics={"test_r2": classical_r2})
    return classical, replace(
        make_linear_model(40), family="network", metrics={"test_r2": network_r2}
    )


@pytest.mark.parametrize(
    ("scores", "best"),
    [
        ((0.8, 0.7), "classical"),
        ((0.7, 0.7), "network"),
        ((0.1, NAN), "classical"),
        ((-0.1, None), "network"),
    ],
)
def test_classical_model_is_best_only_if_it_scores_higher(scores, best):
    assert ModelSet(make_model_pair(*scores)).best.family == best


def test_ensemble_applies_weights_and_single_model_is_best(spark):
    df = make_hourly_df(spark, ozone=[1.0])
    weighted_row = ModelSet(make_model_pair(), {"network": 2}).score(df).first()
    assert (
        weighted_row.classical_aqi,
        weighted_row.network_aqi,
        weighted_row.ensemble_aqi,
    ) == (11, 41, 31)
    single_model_row = ModelSet(make_model_pair(-5)[:1]).score(df).first()
    assert (
        single_model_row.network_aqi,
        single_model_row.ensemble_aqi,
        single_model_row.best_aqi,
    ) == (None, 11, 11)
    with pytest.raises(ValueError, match="weights"):
        ModelSet(make_model_pair(), {"network": -1})


def test_features_that_are_null_or_lack_exact_column_match_use_fill_values(spark):
    df = make_hourly_df(spark, ozone=[5.0, NAN])
    model = make_linear_model(
        100, features=("ozone", "Ozone", "ozone ", "datetime", "ozone")
    )
    model = replace(model, inputs=replace(model.inputs, fill_values=np.arange(5.0)))
    assert model.missing_features(df) == ["Ozone", "ozone ", "datetime"]
    for prediction_col in (model.estimate(df), predict_all([model], df)[0]):
        assert values(df.withColumn("estimate", prediction_col), "estimate") == [
            116,
            110,
        ]


def test_pagination_returns_every_model(spark):
    pages = iter_model_pages(
        read_table(spark, get_data_dir("sf0.001"), "model_versions"), page_size=4
    )
    assert [[model.version for model in page] for page in pages] == [
        [1, 2, 3, 4],
        [5, 6, 7, 8],
    ]
