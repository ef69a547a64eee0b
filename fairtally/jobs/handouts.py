"""Export published reports as CSV sheets for the banks, with Chinese headings and text labels for booleans."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StructType

from fairtally.config import MONTHLY, WEEKLY, CampaignConfig, Mode
from fairtally.jobs.audit import audit_run
from fairtally.jobs.losses import list_reports
from fairtally.jobs.scoring import BANK_SORT_KEYS, DAY_SORT_KEYS, scoring_run
from fairtally.operators.joins import stacked
from fairtally.sources.files import Folder
from fairtally.sources.sheets import read_sheets_as_strings, write_sheets
from fairtally.sources.store import (
    NotPublishedError,
    StoreView,
    empty_dataframe,
    open_store,
)
from fairtally.sources.warehouse import Source
from fairtally.workspace import run_concurrently, new_scratch_folder

# Column-to-heading mappings per sheet type, in output order. Columns missing from a report are skipped.
_FILING_HEADINGS = {
    "bank_name": "银行名称",
    "manager_name": "客户经理",
    "account": "客户经理账号",
    "customer_name": "客户姓名",
    "created_at": "创建时间",
    "season": "淡旺季",
    "phone": "手机号",
    "address": "信息位置",
    "spacing_ok": "是否满足建档三分钟",
    "is_first": "是否为第一条建档记录",
    "season_rejected": "是否淡旺季剔除",
    "address_ok": "地址是否有效",
    "address_count": "地址重复次数",
}
_APPLICATION_HEADINGS = {
    "bank_name": "银行名称",
    "customer_name": "客户姓名",
    "id_card": "身份证号",
    "mobile": "联系方式",
    "marketing_manager": "营销客户经理",
    "lead_manager": "主办客户经理",
    "origin": "客户来源（APP/二维码）",
    "qr_name": "二维码名称",
    "qr_label": "二维码标签",
    "product_name": "申请产品名称",
    "apply_date": "申请时间",
    "state": "申请进度",
    "rec_amount": "申请预授信额度",
    "qr_id": "二维码id",
    "cooldown_kept": "同一百天保留",
    "apply_year": "申请年份",
    "apply_month": "申请月份",
}
_SURVEY_HEADINGS = {
    "bank_name": "银行名称",
    "customer_name": "客户姓名",
    "id_card": "身份证号",
    "mobile": "联系方式",
    "loan_apply_id": "贷款申请编码",
    "product_name": "产品名称",
    "marketing_manager": "营销客户经理",
    "lead_manager": "主办客户经理",
    "finish_rate": "调查完成度",
    "duration_minutes": "调查耗时（分）",
    "finished_at": "调查完成时间",
    "status": "调查状态",
    "cooldown_kept": "同一百天保留",
    "duration_ok": "调查耗时是否大于5分钟",
    "completion_ok": "调查完成度是否大于95%",
}
_QR_MONTH_HEADINGS = {
    "bank_name": "银行名称",
    "manager_name": "客户经理",
    "account": "客户经理账号",
    "qr_id": "二维码id",
    "qr_name": "二维码名称",
    "qr_label": "二维码标签",
    "apply_year": "申请年份",
    "apply_month": "申请月份",
    "n_applications": "申请量",
    "n_valid": "有效申请量",
}
_DAILY_HEADINGS = {
    "day": "日期",
    "bank_id": "银行ID",
    "bank_name": "银行名称",
    "account": "客户经理账号",
    "manager_name": "客户经理姓名",
    "points": "当日积分",
    "filings": "客户建档数",
    "channels": "有效渠道铺设数",
    "referrals": "老客户转介绍数",
    "applications": "客户申请准入数",
    "surveys": "客户调查通过数",
}
_MANAGER_HEADINGS = {
    "bank_name": "银行名称",
    "manager_name": "客户经理名称",
    "account": "客户经理账号",
    "points": "累计积分",
    "overall_rank": "整体排名",
    "rank_in_bank": "行内排名",
    "filings": "客户建档数合计",
    "applications": "客户申请准入数合计",
    "surveys": "客户调查通过数合计",
}
_BANK_HEADINGS = {
    "bank_name": "银行名称",
    "points": "总积分",
    "mean_points": "平均积分",
    "bank_rank": "排名",
    "managers": "客户经理数量",
    "filings": "客户建档数合计",
    "applications": "客户申请准入数合计",
    "surveys": "客户调查完成数",
}
_UNQUALIFIED_COLUMNS = (
    "bank_name",
    "customer_name",
    "id_card",
    "mobile",
    "marketing_manager",
    "lead_manager",
    "origin",
    "qr_label",
    "qr_name",
    "product_name",
    "apply_date",
    "state",
    "rec_amount",
)
_UNQUALIFIED_HEADINGS = {
    column: _APPLICATION_HEADINGS[column] for column in _UNQUALIFIED_COLUMNS
}
_QUALIFIED_HEADINGS = {
    column: heading
    for column, heading in _UNQUALIFIED_HEADINGS.items()
    if column != "qr_name"
}
# Maps report name prefixes to their sheet headings.
_HEADINGS_BY_REPORT = {
    ("filing_audit", "valid_filings"): _FILING_HEADINGS,
    ("application_audit", "valid_applications"): _APPLICATION_HEADINGS,
    ("qr_qualified",): _QUALIFIED_HEADINGS,
    ("qr_unqualified",): _UNQUALIFIED_HEADINGS,
    ("survey_audit", "valid_surveys"): _SURVEY_HEADINGS,
    ("qr_month",): _QR_MONTH_HEADINGS,
    ("daily_scores",): _DAILY_HEADINGS,
    ("manager_ranking", "manager_summary"): _MANAGER_HEADINGS,
    ("bank_ranking",): _BANK_HEADINGS,
}

# Titles of the three leaderboards. Each is stored in a sidecar file because some file systems do not support
# Chinese file names.
TITLES = {
    "manager_summary": "汇总数据",
    "manager_ranking": "个人排名",
    "bank_ranking": "银行排名",
}
TITLE_FILE = "_title.txt"

# Labels for (true, false, null) verdicts. In English: yes/no, kept/rejected and "already rejected as a duplicate".
_YES_NO = ("是", "否", None)
_VERDICT_LABELS = {
    "cooldown_kept": ("保留", "剔除", None),
    "spacing_ok": ("是", "否", "不满足第一次建档已剔除"),
}


def _format_verdict(column: str) -> Column:
    true_label, false_label, null_label = _VERDICT_LABELS.get(column, _YES_NO)
    return (
        when(col(column), true_label)
        .when(~col(column), false_label)
        .otherwise(null_label)
    )


def format_sheet(name: str, report: DataFrame) -> DataFrame:
    """Format the audit or scoring report ``name`` for export, applying its headings and boolean labels."""
    headings = next(
        headings
        for prefixes, headings in _HEADINGS_BY_REPORT.items()
        if name.startswith(prefixes)
    )
    formatted = {
        column: _format_verdict(column) if dtype == "boolean" else col(column)
        for column, dtype in report.dtypes
    }
    return report.select(
        [
            formatted[column].alias(heading)
            for column, heading in headings.items()
            if column in formatted
        ]
    )


def _read_sorted_report(report_store: StoreView, name: str, label: str) -> DataFrame:
    """Read a report in export order. The summary lacks the bank sort key, so it is derived from the ranking."""
    if name in TITLES:
        report = report_store.read(
            "bank_ranking" if name == "bank_ranking" else "manager_ranking", label
        )
        ordered = report.orderBy(
            [column for column in BANK_SORT_KEYS if column in report.columns]
        )
        return ordered.select(report_store.schema(name).names)
    report = report_store.read(name, label)
    return report.orderBy(*DAY_SORT_KEYS) if name.startswith("daily_scores") else report


def publish_sheets(
    spark: SparkSession, output: str, run_name: str, label: str
) -> DataFrame:
    """Export a period's reports from ``<output>/<run_name>`` as CSV sheets in ``<output>/<run_name>_sheets``.

    A rerun replaces only the sheets whose source report has changed. Each sheet's current folder is
    recorded in ``_current/<report>/<label>.txt``. Returns the ``read_sheet_contents`` summary.
    """
    report_store = open_store(spark, output, run_name)
    sheet_store = open_store(spark, output, f"{run_name}_sheets")
    names = [
        name
        for name in list_reports(report_store)
        if label in report_store.labels(name)
    ]
    if not names:
        raise NotPublishedError(f"no {run_name} reports are published for {label}")
    with sheet_store.transaction() as transaction:
        transaction.periods.add(label)

        def publish(name: str) -> None:
            version = report_store.locate(name, label).removeprefix(report_store.root)
            if transaction.progress.get(f"source of {name}/{label}") == version:
                return
            transaction.progress[f"source of {name}/{label}"] = version
            sheet = format_sheet(name, _read_sorted_report(report_store, name, label))
            write_sheets(
                sheet, folder := transaction.new_part(name, sheet.schema, label)
            )
            if name in TITLES:
                Folder(spark, folder).create_text(TITLE_FILE, TITLES[name])

        run_concurrently(spark, [partial(publish, name) for name in names])
    return read_sheet_contents(sheet_store, label)


def read_sheet_contents(store: StoreView, label: str) -> DataFrame:
    """Read back a period's sheets and summarize their values for validation before distribution.

    Returns one row per ``report``, ``position`` (1-based), ``heading`` and distinct ``cell`` value, with its count in
    ``n_cells``. Blank cells become empty strings. A double column instead yields one row with its ``total`` and a
    null ``cell``. Each column of an empty sheet also yields one row with a null ``cell``.
    """

    def unpivot_sheet(name: str) -> DataFrame:
        sheet = read_sheets_as_strings(store.spark, store.locate(name, label))
        cell_structs = [
            struct(
                lit(position).alias("position"),
                lit(heading).alias("heading"),
                (
                    lit(None)
                    if field.dataType == DoubleType()
                    else coalesce(heading, lit(""))
                ).alias("cell"),
                (col(heading) if field.dataType == DoubleType() else lit(None))
                .cast("double")
                .alias("number"),
            )
            for position, (heading, field) in enumerate(
                zip(sheet.columns, store.schema(name), strict=True), start=1
            )
        ]
        if not sheet.isEmpty():
            return sheet.select(
                lit(name).alias("report"),
                inline(array(*cell_structs)),
                lit(1).alias("n"),
            )
        header = store.spark.range(1).select(
            posexplode(lit(sheet.columns)).alias("index", "heading")
        )
        position = (col("index") + 1).alias("position")
        return header.select(
            lit(name).alias("report"), position, "heading", lit(0).alias("n")
        )

    names = [name for name in store.tables() if label in store.labels(name)]
    empty_df = empty_dataframe(
        store.spark, StructType.fromDDL("cell string, number double")
    )
    all_cells = stacked(
        [
            *run_concurrently(
                store.spark, [partial(unpivot_sheet, name) for name in names]
            ),
            empty_df,
        ]
    )
    return all_cells.groupBy("report", "position", "heading", "cell").agg(
        F.sum("n").alias("n_cells"), F.sum("number").alias("total")
    )


def audit_sheets(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = WEEKLY,
    output: str | None = None,
) -> DataFrame:
    """Run the audit, export its nine reports as sheets, and return the ``read_sheet_contents`` summary."""
    output = output or new_scratch_folder(spark, "audit")
    audit_run(spark, source, config, output)
    return publish_sheets(spark, output, "audit", str(config.period.end))


def scoring_sheets(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig,
    output: str | None = None,
    roster: DataFrame | None = None,
) -> DataFrame:
    """Call ``scoring_run``, export its reports as sheets, and return the ``read_sheet_contents`` summary."""
    output = output or new_scratch_folder(spark, "scoring")
    scoring_run(spark, source, config, output, roster)
    return publish_sheets(spark, output, config.mode.value, str(config.period.end))


def weekly_scoring_sheets(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = WEEKLY,
    output: str | None = None,
) -> DataFrame:
    """Run ``scoring_sheets`` to publish the seven sheets sent to the banks each week."""
    return scoring_sheets(spark, source, config.in_mode(Mode.WEEKLY), output)


def monthly_scoring_sheets(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = MONTHLY,
    output: str | None = None,
) -> DataFrame:
    """Run ``scoring_sheets`` to publish the eleven monthly sheets, including QR code reports and their drill-downs."""
    return scoring_sheets(spark, source, config.in_mode(Mode.MONTHLY), output)
