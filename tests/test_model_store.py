"""Test model persistence, versioning and the hyperparameter CSV file."""

from datetime import date

import pytest

from cabmeter.models import store
from cabmeter.models.fares import FARE_SPEC, PRICE_SPEC, DEFAULT_PENALTY
from cabmeter.models.linear import Penalty
from cabmeter.models.training import fit_model
from cabmeter.operators.features import model_rows
from tests.builders import make_dataframe, make_random_trips


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(
        model_rows(make_dataframe(spark, make_random_trips(100))),
        FARE_SPEC,
        DEFAULT_PENALTY,
    )


def test_model_save_load_round_trip(spark, tmp_path, model):
    store.save_model(spark, model, str(tmp_path))
    assert store.load_model(spark, str(tmp_path), FARE_SPEC, DEFAULT_PENALTY) == model


def test_replacing_saved_model_requires_overwrite(spark, tmp_path, model):
    model_dir = str(tmp_path)
    store.save_model(spark, model, model_dir)
    with pytest.raises(FileExistsError):
        store.save_model(spark, model.baseline(), model_dir)
    assert store.load_model(spark, model_dir) == model
    store.save_model(spark, model.baseline(), model_dir, overwrite=True)
    assert store.load_model(spark, model_dir) == model.baseline()


def test_model_without_training_rows_cannot_overwrite_saved_model(
    spark, tmp_path, model
):
    store.save_model(spark, model, str(tmp_path))
    with pytest.raises(ValueError, match="No rows"):
        store.save_model(
            spark,
            fit_model(model_rows(make_dataframe(spark, [])), FARE_SPEC),
            str(tmp_path),
            overwrite=True,
        )
    assert store.load_model(spark, str(tmp_path)) == model


def test_load_raises_on_missing_or_mismatched_model(spark, tmp_path, model):
    model_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError, match="no saved model"):
        store.load_model(spark, model_dir)
    store.save_model(spark, model, model_dir)
    for spec, penalty in ((PRICE_SPEC, None), (FARE_SPEC, Penalty(0.1, 0.1))):
        with pytest.raises(store.ModelMismatchError):
            store.load_model(spark, model_dir, spec, penalty)


def test_list_versions_skips_incomplete_versions(spark, tmp_path, model):
    months = [date(2021, 12, 1), date(2022, 1, 1)]
    for month in reversed(months):
        store.save_version(spark, model, str(tmp_path), month)
    (tmp_path / "valid_from=2022-02-01").mkdir()
    assert store.list_versions(spark, str(tmp_path)) == months


def test_parameter_file_has_single_row_without_index(spark, tmp_path):
    params_path = tmp_path / "parameters.csv"
    for penalty in (Penalty(0.5, 0.05), DEFAULT_PENALTY):
        store.write_penalty(spark, penalty, str(params_path))
    assert params_path.read_text() == "alpha,reg_param\n0.3,0.01\n"


@pytest.mark.parametrize(
    "text", [",alpha,reg_param\n0,0.3,0.01\n", "reg_param,alpha\r\n0.01,0.3"]
)
def test_parameters_are_read_by_column_name(spark, tmp_path, text):
    (tmp_path / "parameters.csv").write_text(text)
    assert (
        store.read_penalty(spark, str(tmp_path / "parameters.csv")) == DEFAULT_PENALTY
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        "alpha\n0.3\n",
        "alpha,reg_param\n0.3\n",
        "alpha,reg_param\n0.1,0.1\n0.2,0.2\n",
    ],
)
def test_malformed_parameter_file_is_rejected(spark, tmp_path, text):
    (tmp_path / "parameters.csv").write_text(text)
    with pytest.raises(ValueError, match="exactly one row"):
        store.read_penalty(spark, str(tmp_path / "parameters.csv"))
