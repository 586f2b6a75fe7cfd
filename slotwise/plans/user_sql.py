"""Build product tables from Spark SQL files, individually or as a DAG of dependent jobs."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from decimal import Decimal
from graphlib import TopologicalSorter
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from slotwise.periods import as_date
from slotwise.plans.build import format_pivot_marker
from slotwise.session import get_parallelism, create_isolated_session
from slotwise.storage.lake import Lake, validate_identifier

BUNDLED_STATEMENTS = Path(__file__).parent / "statements"

# Maps each parameter type to its accepted JSON value types and its converter.
PARAMETER_TYPES = {
    "string": ((str,), str),
    "integer": ((int,), int),
    "decimal": ((int, Decimal), Decimal),
    "boolean": ((bool,), bool),
    "date": ((str,), as_date),
}


@dataclass(frozen=True)
class ProductJob:
    """A job that builds the product ``table`` from ``<folder>/<table>.sql``, after the tables in ``depends_on``."""

    table: str
    folder: Path
    parameters: Mapping[str, object]
    depends_on: tuple[str, ...] = ()

    @classmethod
    def from_file(cls, path: str | Path) -> ProductJob:
        """Load a job from the JSON config next to its SQL file. Each parameter has a ``type`` and a ``value``."""
        config = json.loads(Path(path).read_text(encoding="utf-8"), parse_float=Decimal)
        table = validate_identifier(config.get("table"), f"the table in {path}")
        depends_on = config.get("depends_on", [])
        parameters = {
            name: _parse_parameter(name, spec)
            for name, spec in config.get("parameters", {}).items()
        }
        depends_on = (depends_on,) if isinstance(depends_on, str) else tuple(depends_on)
        return cls(table, Path(path).parent, parameters, depends_on)

    def statement(self) -> str:
        return Path(self.folder, f"{self.table}.sql").read_text(encoding="utf-8")


def _parse_parameter(name: str, spec: object) -> object:
    if not isinstance(spec, dict) or spec.get("type") not in PARAMETER_TYPES:
        raise ValueError(
            f"the parameter {name} needs a type, one of {', '.join(PARAMETER_TYPES)}"
        )
    accepted_types, convert = PARAMETER_TYPES[spec["type"]]
    if type(spec.get("value")) not in accepted_types:
        raise ValueError(
            f"the parameter {name} must be of type {spec['type']}, got {spec.get('value')!r}"
        )
    return convert(spec["value"])


def run_product_jobs(lake: Lake, jobs: Iterable[ProductJob]) -> None:
    """Run the jobs in dependency order, overwriting each job's table with the result of its statement.

    A statement reads the lake's tables through the views ``raw_<environment>_<name>`` and
    ``product_<environment>_<name>``. It may use ``:pivot_date`` (required, bound as a date),
    ``:environment`` (the lake's environment), ``:n_tasks`` (for ``REPARTITION`` hints) and the job's
    other parameters. Spark binds them as literals, so a parameter can only be a value or, inside
    ``IDENTIFIER``, a name. All statements are analysed before the first is run, so a missing
    parameter, table or column, or a dependency cycle, fails before any table is written.
    """
    jobs_by_table: dict[str, ProductJob] = {}
    for job in jobs:
        if jobs_by_table.setdefault(job.table, job) is not job:
            raise ValueError(f"two jobs build the table {job.table}")
    build_order = list(
        TopologicalSorter(
            {job.table: job.depends_on for job in jobs_by_table.values()}
        ).static_order()
    )
    if missing_tables := set(build_order) - {
        *jobs_by_table,
        *lake.table_names("product"),
    }:
        raise ValueError(f"no job builds {', '.join(sorted(missing_tables))}")

    # Register the temp views in an isolated session so runs on different lakes cannot read each other's tables.
    lake = Lake(create_isolated_session(lake.spark), lake.root, lake.environment)

    def register_view(zone: str, name: str, df: DataFrame) -> None:
        df.createOrReplaceTempView(f"{zone}_{lake.environment}_{name}")

    for zone in ("raw", "product"):
        for name in lake.table_names(zone):
            register_view(zone, name, getattr(lake, zone)(name).read())
    ordered_jobs = [
        jobs_by_table[name] for name in build_order if name in jobs_by_table
    ]
    for job in ordered_jobs if len(ordered_jobs) > 1 else ():
        register_view("product", job.table, _execute_job_sql(lake, job))
    for job in ordered_jobs:
        table = lake.product(job.table)
        table.replace(
            _execute_job_sql(lake, job),
            change=format_pivot_marker(job.parameters["pivot_date"]),
        )
        register_view("product", job.table, table.read())


def build_from_sql(
    lake: Lake,
    name: str,
    parameters: Mapping[str, object],
    folder: str | Path = BUNDLED_STATEMENTS,
) -> DataFrame:
    """Run the single job ``<folder>/<name>.sql`` and return the stored rows."""
    run_product_jobs(
        lake,
        [ProductJob(validate_identifier(name, "table name"), Path(folder), parameters)],
    )
    return lake.product(name).read()


def _execute_job_sql(lake: Lake, job: ProductJob) -> DataFrame:
    if job.parameters.get("environment", lake.environment) != lake.environment:
        raise ValueError(
            f"the parameter environment must be the lake's, {lake.environment!r}"
        )
    pivot = as_date(job.parameters.get("pivot_date"), "the parameter pivot_date")
    sql_args = {
        "n_tasks": get_parallelism(lake.spark),
        **job.parameters,
        "pivot_date": pivot,
        "environment": lake.environment,
    }
    try:
        return lake.spark.sql(job.statement(), args=sql_args)
    except AnalysisException as error:
        if error.getCondition() != "UNBOUND_SQL_PARAMETER":
            raise
        raise ValueError(
            f"{job.table}.sql needs the parameter {error.getMessageParameters()['name']}"
        ) from error
