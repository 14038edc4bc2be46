"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass

from pyspark.sql import DataFrame, SparkSession

from crowdlens.plans.audience import creatives, preferences
from crowdlens.plans.devices import activity, churn, formulas, reactivation
from crowdlens.plans.follows import communities, ingest, seniority, structure
from crowdlens.plans.fraud import model as fraud
from crowdlens.plans.identity import (
    lasting_index,
    links,
    neighbours,
    one_id,
    risk_groups,
)
from crowdlens.plans.push import clicks, counters, factors, histories, retention
from crowdlens.plans.similarity import nicknames, vectors, words
from crowdlens.plans.snapshots import upkeep
from crowdlens.session import build_session
from crowdlens.sources.workspace import Workspace
from crowdlens.streaming.clicks import maintain_click_days
from crowdlens.streaming.links import maintain_known_links
from crowdlens.streaming.payers import maintain_daily_payers, score_arriving_payers

JOBS: tuple[Callable[..., DataFrame | None], ...] = (
    clicks.sample_offers,
    clicks.train_click_model,
    clicks.score_clicks,
    clicks.choose_best_pushes,
    clicks.train_vector_model,
    clicks.score_clicks_with_vectors,
    retention.train_retention_model,
    factors.train_factors,
    factors.score_grid,
    factors.recommend_pushes,
    factors.backtest_recommendations,
    counters.publish_click_counters,
    histories.click_histories,
    histories.train_push_embeddings,
    histories.nearest_pushes,
    churn.snapshot_calendar,
    churn.sample_snapshots,
    churn.project_counters,
    churn.train_churn_model,
    churn.score_churn,
    churn.backfill_churn_scores,
    churn.measure_churn_drift,
    formulas.train_formula_model,
    formulas.score_formula_model,
    reactivation.cohort_with_events,
    reactivation.sample_by_exposure,
    reactivation.train_reactivation_model,
    reactivation.score_scenarios,
    reactivation.rank_by_uplift,
    activity.days_inactive,
    activity.weigh_apps,
    activity.weigh_events,
    activity.encode_channels,
    activity.design_matrix,
    preferences.code_profiles,
    preferences.screen_tags,
    preferences.train_talk_model,
    preferences.train_balanced_talk_model,
    preferences.train_sing_model,
    creatives.estimate_reach,
    creatives.unmeasured_creatives,
    creatives.counter_profiles,
    creatives.find_lookalikes,
    creatives.compare_with_retained,
    creatives.rate_unmeasured_devices,
    fraud.train_fraud_model,
    fraud.score_payers,
    links.publish_vertex_index,
    links.encode_edges,
    lasting_index.merge_snapshots,
    risk_groups.publish_risk_groups,
    risk_groups.compare_risk_groups,
    risk_groups.summarise_group_fraud,
    neighbours.publish_risk_neighbours,
    neighbours.count_risk_neighbours,
    neighbours.publish_nickname_neighbours,
    neighbours.neighbours_from_csv,
    neighbours.indirect_phones,
    neighbours.vertices_at_distance,
    neighbours.list_typed_neighbours,
    neighbours.trace_typed_paths,
    neighbours.flag_payers_near_fraud,
    one_id.publish_identities,
    one_id.roll_up_viewing,
    ingest.ingest_edge_files,
    communities.detect_communities,
    structure.weigh_follows,
    structure.find_follow_components,
    structure.count_follow_triangles,
    structure.cluster_follows,
    structure.find_follow_circles,
    structure.profile_components,
    structure.summarise_cluster_fraud,
    seniority.count_older_followers,
    nicknames.normalise_nicknames,
    nicknames.match_punished_nicknames,
    nicknames.publish_similar_nicknames,
    nicknames.publish_nickname_rings,
    words.embed_documents,
    words.find_synonyms,
    vectors.find_near_seeds,
    vectors.find_most_near_seeds,
    vectors.find_close_pairs,
    vectors.find_lookalike_viewers,
    upkeep.load_clicks,
    upkeep.rerun_click_day,
    upkeep.load_links,
    upkeep.rerun_link_type,
    maintain_daily_payers,
    score_arriving_payers,
    maintain_known_links,
    maintain_click_days,
)

# Help text is shared because a parameter name has the same meaning in every job.
_OPTION_HELP = {
    "run_day": "the day to work on and to file the output under",
    "model_day": "the run day of the saved model to use",
    "first_day": "the first day of the period",
    "last_day": "the last day of the period",
    "previous_day": "the earlier snapshot to compare with",
    "snapshot_day": "the identity snapshot to search in",
    "as_of_day": "the day up to which days are counted",
    "scan_day": "the day on which installed apps were scanned",
    "vocabulary_day": "the day whose channels make up the vocabulary",
    "day": "the day whose rows are encoded",
    "source": "the source table; database.table for one in the catalog",
    "target": "the table to publish to; database.table for one in the catalog",
    "edge_table": "a typed edge table by name or path, such as follow_edge; by default the lines of edge_line",
    "src_column": "the edge table's column of followers",
    "dst_column": "the edge table's column of the followed",
    "weight_column": "the edge table's column of weights; empty if it has none",
    "source_type": "the type of the vertices to start from: uid, mobile, idnum, hdid or nick",
    "target_type": "the type of the vertices to look for",
    "link_type": "the type of link to replace",
    "input_path": "the file or folder to read",
    "vertex_path": "the CSV files with the columns vertices and types",
    "edge_path": "the CSV files with the columns src, dst and conn",
    "delimiter": "what separates the fields of a line",
    "strict": "stop at a malformed line",
    "files_per_batch": "the most files to merge at once; by default all new ones",
    "poll_seconds": "keep watching for files at this interval; by default stop when caught up",
    "settle": "merge all deltas into the table before stopping, for readers of plain Parquet",
    "formula": "a label and its terms, as in 'return_label ~ sex + age'",
    "learner": "logistic or trees",
    "model_name": "the name under which the model is filed",
    "unseen": "what to do about a level that training did not see: skip, error or keep",
    "seed": "decides which rows are drawn",
    "count": "how many of the best to return",
    "components": "how many principal components to keep",
    "width": "how many numbers a vector has",
    "probe": "the word to compare with; by default the most frequent",
    "seeds": "the ids of the proven creatives",
    "seed_label": "the label that marks the seed vectors",
    "radius": "the distance that pairs of vectors must stay below",
    "max_distance": "the distance that pairs of nicknames must stay below",
    "recall_radius": "the distance within which no pair is missed; the cost grows with it",
    "recall": "the least chance that a close pair is found",
    "hops": "the exact length of the shortest path",
    "max_hops": "the longest path to follow; accounts that share a phone are two apart",
    "iterations": "how often labels spread before the vote",
    "min_progress": "a pair of sweeps is slow unless its moves fall by more than this",
    "slow_pairs": "how many slow pairs of sweeps a level tolerates",
    "min_gain": "a pair of sweeps is slow unless it raises the modularity by more than this",
}

_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    list[str]: {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving subcommands from the jobs' names, signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="crowdlens", description="Run one analytics job."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=description
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="folder of the source tables, or catalog:<database>",
        )
        subparser.add_argument(
            "--output", required=True, help="folder for tables, models and reports"
        )
        subparser.add_argument(
            "--publish-to", help="database of the catalog that gets the tables instead"
        )
        subparser.add_argument(
            "--result",
            help="new folder for the job's result; by default it is previewed",
        )
        _add_options(subparser, job)
        subparser.set_defaults(job=job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by the parsed arguments, then write or show its result, if any."""
    workspace = Workspace(spark, args.data, args.output, args.publish_to)
    result = args.job(workspace, **_build_kwargs(args.job, args))
    if result is None:
        return
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in its own Spark session, with logging enabled for its reports."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crowdlens").setLevel(logging.INFO)
    with build_session(f"crowdlens {args.job.__name__}") as spark:
        run(spark, args)


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add one option per parameter, expanding config dataclasses into one option per field."""
    for parameter in _get_cli_parameters(target):
        if is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
            continue
        required = parameter.default is inspect.Parameter.empty
        default = None if required else parameter.default
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=default,
            help=_OPTION_HELP[parameter.name]
            + ("" if default is None else " (default: %(default)s)"),
            **_ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {}),
            **({"metavar": "yyyyMMdd"} if parameter.name.endswith("day") else {}),
        )


def _build_kwargs(target: Callable, args: argparse.Namespace) -> dict[str, object]:
    def resolve_value(parameter: inspect.Parameter) -> object:
        arg_type = parameter.annotation
        return (
            arg_type(**_build_kwargs(arg_type, args))
            if is_dataclass(arg_type)
            else getattr(args, parameter.name)
        )

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_cli_parameters(target)
    }


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    """Return all parameters of ``target`` except the workspace."""
    parameters = inspect.signature(target, eval_str=True).parameters.values()
    return [
        parameter for parameter in parameters if parameter.annotation is not Workspace
    ]
