"""The collaboration network: two artists are collaborators if they share a track."""
