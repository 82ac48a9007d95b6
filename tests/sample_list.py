"""A synthetic track list with hand-computed expected results for its ten reports."""

CSV = """\
track_name,artist(s)_name,artist_count,released_year,released_month,released_day,streams,\
in_spotify_playlists,in_deezer_playlists,in_apple_playlists,in_spotify_charts,in_apple_charts,\
in_deezer_charts,in_shazam_charts,bpm,key,mode,danceability_%,energy_%,valence_%,liveness_%,\
acousticness_%,instrumentalness_%,speechiness_%
Alpha,"Ann, Bob",2,2022,1,15,1000,10,"1,200",3,1,2,3,4,120,C#,Major,80,70,50,10,40,0,5
Beta,Ann,1,2022,6,1,1500,20,5,5,2,0,0,,100,,Minor,60,50,40,12,40,0,3
Gamma,"Cy, Bob, Ann",3,2023,3,3,600,1,2,3,5,5,0,1,90,G,Major,50,40,30,9,90,1,3
Delta,Dee,1,2023,7,9,oops,7,0,0,0,0,0,0,140,A,Minor,70,90,60,20,0,0,10
Alpha,Eve,1,2021,2,2,1100,99,99,99,9,9,9,9,128,D,Minor,1,1,1,1,1,1,1
,Ghost,1,2023,1,1,9999,1,1,1,1,1,1,1,100,C,Major,1,1,1,1,1,1,1
Omega,Dee,1,2023,8,8,600,4,4,4,1,1,1,0,110,F,Major,40,30,20,8,10,0,7
Undated,Fay,1,,5,5,5000,2,0,0,0,1,0,0,95,B,Minor,55,45,35,11,5,0,4
"""
