"""Models and listings with similar engines."""
