"""Schema-enforcing dump readers and atomic writers for tables and exports."""
