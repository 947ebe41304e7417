"""Feature selection, scaling and array regressors as MLlib pipeline stages."""

import numpy as np
import pytest

from airshed.errors import SchemaError, NoDataError
from airshed.ml.standardizer import Standardizer, StandardizerModel
from airshed.models.split import training_rows
from airshed.plans import features, inputs, training
from airshed.schema import KEY, MEASURES
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    get_data_dir,
    make_hourly_df,
    values,
)


def test_reloaded_standardizer_matches_built_in_scaling(spark, tmp_path):
    data_dir = get_data_dir("sf0.001")
    model_path = str(tmp_path / "scaling")
    examples_df = inputs.examples(spark, data_dir)
    Standardizer(inputCols=list(MEASURES)).fit(training_rows(examples_df)).save(
        model_path
    )
    scaled_df = (
        StandardizerModel.load(model_path)
        .transform(examples_df)
        .select(*KEY, "split", *MEASURES)
    )
    assert_same_rows(scaled_df, training.feature_standardization(spark, data_dir))


def test_standardizer_imputes_exact_median_and_zeroes_constant_or_empty_columns(spark):
    df = make_hourly_df(spark, x=[0.0, 4.0, NAN, INF], same=[0.1] * 4, none=[NAN] * 4)
    model = Standardizer(inputCols=["x", "same", "none"]).fit(df)
    scaled_df = model.transform(df)
    assert values(scaled_df, "x") == pytest.approx([-(2**0.5), 2**0.5, 0, 0])
    assert values(scaled_df, "same") == values(scaled_df, "none") == [0] * 4
    with pytest.raises(NoDataError):
        Standardizer(inputCols=["x"]).fit(df.limit(0))
    with pytest.raises(SchemaError):
        Standardizer().fit(df)
