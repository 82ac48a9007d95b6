"""The ten standard reports, the menu that runs them by name, and ad hoc SQL."""
