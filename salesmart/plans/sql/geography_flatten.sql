-- uses: geography
SELECT * FROM geography
