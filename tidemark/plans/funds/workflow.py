"""Checkpointed, restartable pipelines that compute annual performance from raw downloads."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.funds import history_files, performance, responses, schemes
from tidemark.sources.fetch import REQUESTS_PER_SAVE, Service
from tidemark.sources.outputs import Outputs
from tidemark.sources.schemas import BROKER_FUNDS, NAV_PAYLOADS, SCHEME_PAGES, SCHEMES
from tidemark.sources.stages import run_stages
from tidemark.sources.tables import table_paths
from tidemark.workspace import materialize, run_concurrently

_SCHEME_LIST_SCHEMA = f"page_id bigint, fetched_at timestamp, {SCHEMES.schema}"
_DIRECTORY_SCHEMA = (
    f"scheme_code bigint, {schemes.ATTRIBUTES_SCHEMA}, n_listings bigint"
)

# Name and schema of each stage's main output.
_STAGE_OUTPUTS = {
    "load": ("scheme_list", _SCHEME_LIST_SCHEMA),
    "match": ("fund_directory", _DIRECTORY_SCHEMA),
    "extract": ("nav_history", responses.HISTORY_SCHEMA),
    "measure": ("annual_performance", performance.PERFORMANCE_SCHEMA),
}


def fund_performance_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Run the load, match, extract and measure stages, and return the annual performance.

    Each stage reads the saved output of upstream stages. A rerun with the same ``output_dir``
    skips completed stages unless their input files have changed. If ``stage`` is set, only that
    stage runs, even if already completed, and its output is returned.

    Responses come from the ``nav_payloads`` table and from any fetch into ``output_dir``. If
    ``service`` is set, a fetch stage runs before extract to request the missing histories.
    """
    outputs = Outputs(spark, output_dir)

    def read_output(stage_name: str) -> DataFrame:
        return outputs.load_csv(*_STAGE_OUTPUTS[stage_name])

    def load() -> None:
        run_concurrently(
            spark,
            lambda: schemes.scheme_list_load(spark, data_dir, outputs.folder),
            lambda: schemes.broker_fund_load(spark, data_dir, outputs.folder),
        )

    def match() -> None:
        unique_schemes = schemes.deduplicate_schemes(read_output("load"))
        funds = outputs.load_csv("broker_funds", BROKER_FUNDS.schema)
        outputs.save_csv(
            schemes.build_directory(unique_schemes, funds), "fund_directory"
        )

    def fetch() -> None:
        responses.fetch_histories(
            outputs, responses.build_nav_requests(read_output("match")), service
        )

    def extract() -> None:
        payloads = responses.load_all_responses(outputs, data_dir)
        responses.save_history(outputs, payloads, read_output("match"))

    def measure() -> None:
        returns = performance.history_returns(
            outputs.load_parquet(responses.ITEMS_NAME)
        )
        performance.save_performance(outputs, returns, read_output("match"))

    fetch_stage = {"fetch": fetch} if service else {}
    stages = {
        "load": load,
        "match": match,
        **fetch_stage,
        "extract": extract,
        "measure": measure,
    }
    input_paths = {
        "load": table_paths(data_dir, SCHEME_PAGES, BROKER_FUNDS),
        "extract": [
            *table_paths(data_dir, NAV_PAYLOADS),
            responses.response_store(outputs).path,
        ],
    }
    run_stages(outputs, stages, {"data_dir": data_dir}, stage, input_paths)
    return (
        responses.load_saved_responses(outputs)
        if stage == "fetch"
        else read_output(stage or "measure")
    )


def nav_fetch_to_performance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_url: str = schemes.NAV_SERVICE_URL,
    service: Service | None = None,
    requests_per_save: int = REQUESTS_PER_SAVE,
    history_csv: str | None = None,
) -> DataFrame:
    """Fetch the NAV histories, save them in the source feed format, and save annual performance.

    Uses each scheme's latest usable response and reports the schemes that have none. Pass
    ``history_csv``, a history in the feed format, to skip fetching. The format has no fetch
    timestamp, so duplicates for a scheme and date resolve to the highest NAV.
    """
    outputs = Outputs(spark, output_dir)
    directory = materialize(schemes.fund_directory(spark, data_dir))
    if history_csv:
        history = history_files.read_history(spark, history_csv)
    else:
        fetch_args = outputs.folder, base_url, service, requests_per_save
        outcomes = responses.nav_fetch_resume(spark, data_dir, *fetch_args)
        outcomes = outputs.save_parquet(outcomes, "fetch_outcomes")
        outputs.save_csv(outcomes.filter("outcome != 'ok'"), "schemes_without_history")
        successful = outcomes.filter("outcome = 'ok'")
        payloads = responses.load_saved_responses(outputs).join(
            successful, "fetch_id", "left_semi"
        )
        items = responses.nav_items(payloads, directory).filter("is_item")
        history = history_files.save_feed_history(outputs, items)
    return performance.save_performance(
        outputs, performance.history_returns(history), directory
    )
