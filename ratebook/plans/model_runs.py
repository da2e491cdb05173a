"""Run models, store their predictions, and write evaluation metrics to a table and the log."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from ratebook.models import code_types, forecast
from ratebook.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def run_forecast(
    warehouse: Warehouse, raw_rates: DataFrame, cutoff: datetime
) -> DataFrame:
    """Write predictions to `rate_forecast`, and model and baseline error metrics to `rate_forecast_quality`."""
    predictions = warehouse.replace(
        "rate_forecast", forecast.forecast_rates(raw_rates, cutoff)
    )
    _save_and_log_metrics(
        warehouse, "rate_forecast_quality", forecast.forecast_errors(predictions)
    )
    return predictions


def run_code_type_imputation(warehouse: Warehouse, raw_rates: DataFrame) -> DataFrame:
    """Write imputed billing code types to `code_types`, and accuracy on held-out codes to `code_types_quality`."""
    imputed = warehouse.replace(
        "code_types", code_types.impute_billing_code_type(raw_rates)
    )
    _save_and_log_metrics(
        warehouse, "code_types_quality", code_types.held_out_accuracy(imputed)
    )
    return imputed


def _save_and_log_metrics(warehouse: Warehouse, table: str, metrics: DataFrame) -> None:
    _log.info("%s: %s", table, warehouse.replace(table, metrics).first().asDict())
