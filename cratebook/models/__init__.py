"""Models for audio analysis, track performance prediction and collaborator recommendation."""
