"""End-to-end plans: each function takes a session and a data location and returns the
DataFrame of one report or job, composed from the operators."""
