"""Message template and rendering for the daily digest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.functions.numbers import format_thousands
from kickstand.functions.text import escape_html, fill_template
from kickstand.plans.partners.kpis import (
    AMOUNT_METRICS,
    COUNT_METRICS,
    KPI_KEY,
    RATIO_METRICS,
    is_active,
)

# Template for the message sent to partners, in the chat's HTML markup.
DIGEST_TEMPLATE = """
<b>{vendor_code}</b>
<b>{dt}</b>

GMV Total: <b>{gmv_total} руб</b>
⟶ GMV MinutePass: <b>{gmv_pass} руб</b>
⟶ GMV Rides: <b>{gmv_rides} руб</b>
    ⤷ Cash: <b>{cash} руб</b>
    ⤷ PaidBonus: <b>{paid_bonus} руб</b>
    ⤷ FreeBonus: <b>{free_bonus} руб</b>
Rides: <b>{paid_rides}</b>
Общий парк: <b>{fleet_total}</b>
Операционный парк: <b>{fleet_work}</b>
Доступный парк: <b>{fleet_avail}</b>
Платных поездок на самокат (от опер парка): <b>{rides_by_oper}</b>
GMV на 1 самокат (от опер парка): <b>{gmv_by_oper}</b>
Платных поездок на активного пользователя: <b>{rides_by_user}</b>
Доступность (от опер парка): <b>{avail_percent}%</b>

{company}
"""


def format_digest(
    template: str = DIGEST_TEMPLATE, escape_names: bool = False
) -> Column:
    """Format a KPI row as a digest message. All underscores are replaced with spaces, including those in names.

    Amounts are rounded independently, so the components may not sum to the total. Names are only HTML-escaped
    if `escape_names` is set.
    """
    format_name = escape_html if escape_names else F.col
    fields = {
        "dt": F.col("dt").cast("string"),
        **{name: format_name(name) for name in ("company", "vendor_code")},
        **{
            name: format_thousands(name)
            for name in (*COUNT_METRICS, *AMOUNT_METRICS, "gmv_pass", "gmv_total")
        },
        **{name: format_thousands(name, decimals=2) for name in RATIO_METRICS},
        "avail_percent": format_thousands(F.col("avail_by_oper") * 100, decimals=2),
    }
    return F.replace(fill_template(template, fields), F.lit("_"), F.lit(" "))


def render_messages(kpis: DataFrame) -> DataFrame:
    """Render one `message` per day, company and active vendor."""
    return kpis.filter(is_active()).select(*KPI_KEY, format_digest().alias("message"))
