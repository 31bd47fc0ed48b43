"""Declared schemas for all input tables. Timestamps are in UTC, and `dt` is a local date."""

SCHEMAS = {
    "payments": """
        payment_id bigint, account_id bigint, vendor_code string, created_utc timestamp_ntz, comment_text string,
        debit_culture string, credit_culture string, bonus_before decimal(18,2),
        debit_bonus decimal(18,2), debit_fiat decimal(18,2), credit_bonus decimal(18,2), credit_fiat decimal(18,2),
        loaded_utc timestamp_ntz
    """,
    "rides": "ride_id bigint, account_id bigint, created_utc timestamp_ntz, city_id bigint, loaded_utc timestamp_ntz",
    "orgs": "vendor_code string, vendor_oid string, company string",
    "vendor_docs": "doc_id string, doc string",
    "locations": "city_id bigint, city string",
    "currencies": "culture string, country_code bigint",
    "countries": "country_code bigint, country_name string",
    "oper_metrics": """
        dt date, company string, vendor_code string, company_type string,
        fleet_total bigint, fleet_work bigint, fleet_avail bigint, active_users bigint, paid_rides bigint,
        gmv_rides decimal(18,2), cash decimal(18,2), paid_bonus decimal(18,2), free_bonus decimal(18,2)
    """,
    "minute_pass": "dt date, vendor_code string, gmv_pass decimal(18,2)",
    "chat_directory": "row_no bigint, company string, in_bot int, chat_id bigint, chat_id_test bigint",
    "report_history": """
        row_no bigint, report_date string, country string, city string, vendor string, company string, inn string,
        currency string, comment_text string,
        n_transactions string, n_users string, fine string, gmv string, compensation string
    """,
    "bot_requests": "request_id bigint, sent_utc timestamp_ntz, url string, http_status int",
    "companies": "company string, company_type string",
    "vehicle_states": """
        change_id bigint, vehicle_id bigint, vendor_code string, state string,
        changed_utc timestamp_ntz, loaded_utc timestamp_ntz
    """,
    "ride_details": """
        ride_id bigint, vendor_code string, vehicle_id bigint, ended_utc timestamp_ntz, price decimal(18,2)
    """,
    "payment_details": "payment_id bigint, payment_type string, ride_id bigint, debit_granted decimal(18,2)",
}
