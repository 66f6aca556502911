"""The marketing graph, stored as one table per node type and edge type.

Nodes are contacts, outcome types and campaigns. A call edge links an outcome type to a contact.
A touch edge represents one sent message and links a campaign to a contact.
"""
