"""Fixed names, codes and formats that outputs and downstream consumers depend on."""

# Call outcome categories.
FRONTER = "Fronter"
CLOSER = "Closer"
OTHER_ROLE = "Other"
POSITIVE = "Positive"
NEGATIVE = "Negative"
NEUTRAL = "Neutral"
ADMIN = "Admin"
CONTACTED = "Contacted"
NOT_CONTACTED = "Not Contacted"

# Outcomes that reports match by exact text, keyword and prefix, respectively.
COMPLETED_SALE = "sale-sales completed"
APPOINTMENT_SET = "apset"
OPT_OUT_PREFIX = "dnc"

# Default medium and source for leads that match no attribution rule.
UNTRACKED_MEDIUM = "Organic / Untracked"
OTHER_SOURCE = "Other"

# Status code of a sold case.
SOLD_CASE_STATUS = "10"

# Case stages, in dashboard column order. TODAY marks the as-of date.
SALE_DATE = "Sale Date"
DOC_DATE = "Doc Date"
TODAY = "Today"
CLOSED = "Closed"
HOLD = "Hold"
CASE_STAGES = (
    "Check Requested",
    CLOSED,
    DOC_DATE,
    "Estoppel",
    "Execution",
    "Inventory",
    "Inventory - Active",
    "Inventory - New",
    "Inventory - Ready to Relist",
    "Inventory - Scheduled",
    "Inventory - Unsold",
    "Purchase Agreement",
    SALE_DATE,
    "Transferred",
    "Welcome",
    HOLD,
)

# Type code for transfer cases, and the label and name of the transfer-only stage.
TRANSFER_TYPE = "TRANSFER"
TRANSFER_LABEL = "1b"
TRANSFER_STAGE = "Transfer Days"

# Fallbacks for missing or invalid names in greetings and signatures.
FALLBACK_GREETING = "there"
COUPLE_GREETING = "there !"
DEFAULT_AGENT_NAME = "Taylor"
DEFAULT_SIGNATURE = "Taylor M."
SYSTEM_LOGIN = "SYSTEM"

# Regexes for a full email address, a full phone number and the start of an outcome code.
EMAIL_PATTERN = r"[A-Za-z0-9_.+-]+@[A-Za-z0-9-]+\.[A-Za-z0-9.-]+"
PHONE_PATTERN = r"(\+[0-9]{1,2}\s)?\(?[0-9]{3}\)?[\s.-]?[0-9]{3}[\s.-]?[0-9]{4}"
OUTCOME_CODE_PATTERN = r"[A-Za-z09]*[^-]"

# Attribution window: a message is credited with sales and appointments up to this many days later.
RESPONSE_DAYS = 7
