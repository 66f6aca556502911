"""Streaming jobs that update tables incrementally as files arrive in a landing zone.

Calls can arrive weeks late and be corrected even later, so no job uses a watermark. Late rows are
never dropped, and results do not depend on arrival order or micro-batch boundaries.
Each job stores its checkpoint alongside its tables and resumes from it on restart.
"""
