"""Neighbourhood, distance and district calculations, implemented as equi-joins on grid cells."""
