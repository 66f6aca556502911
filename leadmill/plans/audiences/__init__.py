"""Send lists for email, SMS and postal mail, with their suppression rules."""
