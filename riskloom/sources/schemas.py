"""Schemas and column roles for the lender's extracts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.operators.columns import numeric_columns, string_columns

APPLICANT_ID = "sk_id_curr"
LOAN_ID = "sk_id_prev"
BUREAU_CREDIT_ID = "sk_id_bureau"
ROW_ORDER = "seq"
LABEL = "target"
IS_TRAIN = "is_train"

SCORE_SCHEMA = f"{APPLICANT_ID} bigint, {LABEL} double"


def is_attribute(name: str) -> bool:
    """Return whether a column can be a feature. IDs, the row order, the label and the train flag are excluded."""
    return not name.startswith("sk_id_") and name not in (ROW_ORDER, LABEL, IS_TRAIN)


def attribute_columns(df: DataFrame) -> list[str]:
    return list(filter(is_attribute, df.columns))


def numeric_attribute_columns(df: DataFrame) -> list[str]:
    return list(filter(is_attribute, numeric_columns(df)))


def string_attribute_columns(df: DataFrame) -> list[str]:
    return list(filter(is_attribute, string_columns(df)))


@dataclass(frozen=True)
class ExtractSchema:
    """Column types by name. Feature formulas require the `needed` columns; `optional` columns are used if present."""

    needed: dict[str, str]
    optional: dict[str, str]

    @classmethod
    def declare(cls, required: str, optional: str = "") -> ExtractSchema:
        return cls(
            *(
                dict(field.split() for field in ddl.split(",") if field)
                for ddl in (required, optional)
            )
        )

    @property
    def types(self) -> dict[str, str]:
        return self.needed | self.optional

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )


_APPLICATION_REQUIRED = """
    sk_id_curr bigint, name_education_type string, organization_type string, cnt_children int,
    cnt_fam_members double, amt_income_total double, amt_credit double, amt_annuity double, amt_goods_price double,
    days_birth int, days_employed int, days_id_publish int, days_last_phone_change double, own_car_age double,
    ext_source_1 double, ext_source_2 double, ext_source_3 double"""
_APPLICATION_OPTIONAL = """
    seq bigint, name_contract_type string, name_income_type string, name_family_status string,
    occupation_type string, repair_fund_mode string, weekday_applied string, flag_own_car string,
    days_registration double, device_score double, region_population_relative double, region_rating int,
    living_area_avg double, living_area_median double, common_area_avg double, cnt_bureau_enquiries double,
    flag_mobile int, flag_work_phone int, flag_extra_document int"""

EXTRACT_SCHEMAS = {
    "application_train": ExtractSchema.declare(
        f"{_APPLICATION_REQUIRED}, target int", _APPLICATION_OPTIONAL
    ),
    "application_test": ExtractSchema.declare(
        _APPLICATION_REQUIRED, _APPLICATION_OPTIONAL
    ),
    "bureau": ExtractSchema.declare(
        """sk_id_bureau bigint, sk_id_curr bigint, days_credit int, days_credit_enddate double,
        days_enddate_fact double, credit_day_overdue int, amt_credit_sum double, amt_credit_sum_debt double,
        amt_credit_sum_limit double, amt_annuity double""",
        "credit_active string, credit_type string",
    ),
    "bureau_balance": ExtractSchema.declare(
        "sk_id_bureau bigint, months_balance int, status string"
    ),
    "previous_application": ExtractSchema.declare(
        """sk_id_prev bigint, sk_id_curr bigint, name_contract_type string, name_client_type string,
        name_contract_status string, days_decision int, amt_application double, amt_credit double,
        amt_annuity double, amt_down_payment double, amt_goods_price double, cnt_payment double""",
        "code_reject_reason string, name_loan_purpose string, rate_down_payment double",
    ),
    "pos_cash_balance": ExtractSchema.declare(
        """sk_id_prev bigint, sk_id_curr bigint, months_balance int, cnt_instalment double,
        cnt_instalment_future double, sk_dpd int, sk_dpd_def int, name_contract_status string""",
        "seq bigint",
    ),
    "credit_card_balance": ExtractSchema.declare(
        """sk_id_prev bigint, sk_id_curr bigint, months_balance int, amt_balance double,
        amt_credit_limit_actual double, amt_payment_current double, amt_inst_min_regularity double,
        amt_drawings_current double, amt_drawings_atm_current double, amt_drawings_other_current double,
        amt_drawings_pos_current double, cnt_drawings_current double, cnt_drawings_atm_current double,
        cnt_drawings_other_current double, cnt_drawings_pos_current double, sk_dpd int""",
        "seq bigint, name_contract_status string",
    ),
    "installments_payments": ExtractSchema.declare(
        """sk_id_prev bigint, sk_id_curr bigint, num_instalment_version double, days_instalment double,
        days_entry_payment double, amt_instalment double, amt_payment double""",
        "seq bigint, num_instalment_number int",
    ),
    "application_csv": ExtractSchema.declare(
        "seq bigint, file_name string, line_text string", "line_no bigint"
    ),
}

# Required label columns, whether labels come from a separate table or from the training applications.
LABEL_TABLE = "target"
LABEL_SCHEMA = ExtractSchema.declare(f"{APPLICANT_ID} bigint, {LABEL} int")

# Schema of the application files whose raw lines are stored in the `application_csv` extract.
INCOMING_APPLICATION_SCHEMA = ExtractSchema.declare(
    "sk_id_curr bigint",
    """target int, cnt_children int, amt_income_total double, amt_credit double, amt_annuity double,
    days_birth int, days_employed int, ext_source_2 double, name_education_type string, organization_type string""",
)
