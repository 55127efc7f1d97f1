"""The music-play star: songs, artists, users, time and songplays, in four load styles.

* lake       distinct inner matches, ``row_number``-style dense ids, partitioned Parquet.
* warehouse  staged by column name, latest event per user, whole-second times.
* rowstore   insert-or-ignore dimensions, level upserts, exact-duration lookups.
* scheduled  left join on whole-second duration, MD5 keys, per-play time rows.
"""
