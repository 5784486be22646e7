"""Declared schemas of the raw sources and the cleaned tables (Spark DDL)."""

RAW_BRANCH = (
    "BRANCH_CODE BIGINT, BRANCH_NAME STRING, BRANCH_STREET STRING, BRANCH_CITY STRING, "
    "BRANCH_STATE STRING, BRANCH_ZIP STRING, BRANCH_PHONE STRING, LAST_UPDATED TIMESTAMP"
)

RAW_CARDHOLDER = (
    "SSN BIGINT, FIRST_NAME STRING, MIDDLE_NAME STRING, LAST_NAME STRING, CREDIT_CARD_NO STRING, "
    "APT_NO STRING, STREET_NAME STRING, CUST_CITY STRING, CUST_STATE STRING, CUST_COUNTRY STRING, "
    "CUST_ZIP STRING, CUST_PHONE STRING, CUST_EMAIL STRING, LAST_UPDATED TIMESTAMP"
)

RAW_TRANSACTION = (
    "CREDIT_CARD_NO STRING, DAY INT, MONTH INT, YEAR INT, CUST_SSN BIGINT, BRANCH_CODE BIGINT, "
    "TRANSACTION_TYPE STRING, TRANSACTION_VALUE DOUBLE, TRANSACTION_ID BIGINT"
)

LOAN_APPLICATION = (
    "Application_ID STRING, Gender STRING, Married STRING, Dependents STRING, Education STRING, "
    "Self_Employed STRING, Credit_History INT, Property_Area STRING, Income STRING, "
    "Application_Status STRING"
)

LOAN_FEED_PAGE = "FETCH_ID BIGINT, PAGE_URL STRING, HTTP_STATUS INT, FETCHED_AT TIMESTAMP, BODY STRING"

PROFILE_EDIT = "CHANGE_SEQ BIGINT, SSN BIGINT, FIELD STRING, NEW_VALUE STRING, SUBMITTED_AT TIMESTAMP"

REPORT_REQUEST = (
    "REQUEST_ID BIGINT, REQUEST_KIND STRING, ZIP_CODE STRING, MONTH_YEAR STRING, CARD_NO STRING, "
    "SSN_TEXT STRING, START_DATE STRING, END_DATE STRING, REQUESTED_AT TIMESTAMP"
)

# Cleaned tables, in stored column order.
BRANCH_COLUMNS = [
    "BRANCH_CODE", "BRANCH_NAME", "BRANCH_STREET", "BRANCH_CITY", "BRANCH_STATE",
    "BRANCH_ZIP", "BRANCH_PHONE", "LAST_UPDATED",
]
TRANSACTION_COLUMNS = [
    "CREDIT_CARD_NO", "CUST_SSN", "BRANCH_CODE", "TRANSACTION_TYPE", "TRANSACTION_VALUE",
    "TRANSACTION_ID", "TIMEID", "YEAR_MONTH",
]
# The transaction columns shown in lookups and report files.
TRANSACTION_REPORT_COLUMNS = TRANSACTION_COLUMNS[:-1]
CUSTOMER_COLUMNS = [
    "SSN", "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME", "CREDIT_CARD_NO", "CUST_CITY", "CUST_STATE",
    "CUST_COUNTRY", "CUST_ZIP", "CUST_PHONE", "CUST_EMAIL", "LAST_UPDATED", "FULL_STREET_ADDRESS",
]
LOAN_COLUMNS = [
    "Application_ID", "Gender", "Married", "Dependents", "Education", "Self_Employed",
    "Credit_History", "Property_Area", "Income", "Application_Status",
]

# The customer fields a profile edit may change.
EDITABLE_FIELDS = [
    "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME", "FULL_STREET_ADDRESS", "CUST_CITY", "CUST_STATE",
    "CUST_COUNTRY", "CUST_ZIP", "CUST_PHONE", "CUST_EMAIL",
]

# The seven transaction type labels of the card system.
TRANSACTION_TYPES = ["Bills", "Education", "Entertainment", "Gas", "Grocery", "Healthcare", "Test"]
