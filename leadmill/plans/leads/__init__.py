"""Lead cleansing, inbound feeds, conversion metrics and duplicate detection."""
